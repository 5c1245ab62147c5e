"""Run one fleetbar job from the command line and write its result as Parquet.

    python -m fleetbar counter_rate /data/fleet /data/out/counter_rate
    python -m fleetbar --list

The job name is a function of one of the ``fleetbar.plans`` modules; it reads
the tables below the input folder and the result is written to the output
folder (overwritten).  Settings such as ``spark.checkpoint.dir`` come from the
usual ``spark-submit`` configuration.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from fleetbar.plans import blocks, delivery, health, ingest, layout, network, sites, streams, weather
from fleetbar.session import prepare

MODULES = [ingest, network, health, delivery, blocks, weather, layout, sites, streams]


def find_job(name: str):
    for m in MODULES:
        f = getattr(m, name, None)
        if callable(f) and list(inspect.signature(f).parameters) == ["spark", "base_dir"]:
            return f
    raise SystemExit(f"unknown job {name!r}; see --list")


def job_names() -> list[str]:
    out = set()
    for m in MODULES:
        for n, f in inspect.getmembers(m, inspect.isfunction):
            if (not n.startswith("_") and f.__module__ == m.__name__
                    and list(inspect.signature(f).parameters) == ["spark", "base_dir"]):
                out.add(n)
    return sorted(out)


def main() -> None:
    ap = argparse.ArgumentParser(prog="python -m fleetbar")
    ap.add_argument("job", nargs="?")
    ap.add_argument("base_dir", nargs="?")
    ap.add_argument("output", nargs="?")
    ap.add_argument("--list", action="store_true")
    a = ap.parse_args()
    if a.list or not a.job:
        print("\n".join(job_names()))
        return
    spark = prepare(SparkSession.builder.appName(f"fleetbar-{a.job}").getOrCreate())
    df = find_job(a.job)(spark, a.base_dir)
    df.write.mode("overwrite").parquet(a.output)


if __name__ == "__main__":
    main()
