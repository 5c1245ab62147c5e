import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetbar.operators import board, parse
from fleetbar.plans.health import capture_readings
from fleetbar.plans.ingest import load_captures
from fleetbar.sources.streams import stream_table
from fleetbar.streaming import jobs
from tests.conftest import captures_df

PARTS = 4


@pytest.fixture(scope="module")
def arrivals(data_dir):
    """The odd captures cut into files in arrival order (received_at, capture_id)."""
    t = pq.read_table(f"{data_dir}/odd/captures.parquet")
    pdf = t.to_pandas().sort_values(["received_at", "capture_id"], kind="mergesort", ignore_index=True)
    chunks = np.array_split(np.arange(len(pdf)), PARTS)
    root = tempfile.mkdtemp(prefix="fleetbar-arrivals-")
    paths = []
    for i, idx in enumerate(chunks):
        p = os.path.join(root, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(pdf.iloc[idx], schema=t.schema, preserve_index=False), p)
        paths.append(p)
    return pdf, paths


def run_in_two_sittings(spark, paths, start):
    """Feed half the files, stop, then restart from the checkpoint with the rest."""
    src = tempfile.mkdtemp(prefix="fleetbar-src-")
    work = tempfile.mkdtemp(prefix="fleetbar-work-")
    for sitting in (paths[:PARTS // 2], paths[PARTS // 2:]):
        for p in sitting:
            os.symlink(p, os.path.join(src, os.path.basename(p)))
        stream = stream_table(spark, src, "captures", max_files_per_trigger=1)
        start(stream, work).awaitTermination()
    return work


def same_rows(a, b):
    key = lambda t: tuple((x is None, str(x)) for x in t)
    return sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.collect()), key=key)


def batch_captures(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/odd/captures.parquet")


def test_capture_load_stream_equals_batch(spark, arrivals, data_dir):
    _, paths = arrivals
    work = run_in_two_sittings(spark, paths, lambda s, w: jobs.load_captures_stream(
        s, f"{w}/out", f"{w}/cp"))
    got = spark.read.parquet(f"{work}/out").select("capture_id", "probe", "day", "body")
    want = load_captures(batch_captures(spark, data_dir)).select("capture_id", "probe", "day", "body")
    assert got.count() == want.count() == got.select("capture_id").distinct().count()
    assert same_rows(got, want)


def test_readings_and_board_streams_equal_batch(spark, arrivals, data_dir):
    _, paths = arrivals
    work = run_in_two_sittings(spark, paths, lambda s, w: jobs.readings_stream(
        s, f"{w}/readings", f"{w}/quarantine", f"{w}/cp"))
    got = spark.read.parquet(f"{work}/readings").select(*board.READING_COLS)
    want = capture_readings(batch_captures(spark, data_dir)).select(*board.READING_COLS)
    assert same_rows(got, want)
    q = spark.read.parquet(f"{work}/quarantine")
    assert q.count() == parse.rejected_captures(batch_captures(spark, data_dir)).count()

    work = run_in_two_sittings(spark, paths, lambda s, w: jobs.status_board_stream(s, f"{w}/latest", f"{w}/cp"))
    got = jobs.read_board(spark, f"{work}/latest")
    want = board.status_board(capture_readings(batch_captures(spark, data_dir)))
    assert same_rows(got, want.select(*got.columns))


def rates_by_arrival(pdf):
    """Brute force: per key, accept a sample only if newer than every earlier accepted one."""
    out = []
    rows = pdf.sort_values(["recv", "capture_id"], kind="mergesort")
    for _, g in rows.groupby(["host_id", "iface"], sort=False):
        last = None
        for r in g.itertuples():
            if last is not None and r.ts <= last.ts:
                continue
            if last is not None and r.rx >= last.rx and r.tx >= last.tx:
                out.append((r.capture_id, r.iface))
            last = r
    return sorted(out)


def test_bandwidth_stream_follows_arrival_rules(spark, arrivals, data_dir):
    _, paths = arrivals
    work = run_in_two_sittings(spark, paths, lambda s, w: jobs.bandwidth_stream(s, f"{w}/rates", f"{w}/cp"))
    got = sorted((r["capture_id"], r["iface"]) for r in spark.read.parquet(f"{work}/rates").collect())
    c = batch_captures(spark, data_dir)
    counters = parse.net_counter_parse(c, distinct=False, extra=["received_at"]).select(
        "capture_id", "host_id", "iface", F.unix_micros("ts").alias("ts"), F.unix_micros("received_at").alias("recv"),
        F.col("rx_bytes").alias("rx"), F.col("tx_bytes").alias("tx")).toPandas()
    assert got == rates_by_arrival(counters)
    assert len(got) == len(set(got))


def cadence_by_arrival(pdf, late_s=600):
    keep = []
    for _, g in pdf.sort_values(["recv", "capture_id"], kind="mergesort").groupby(["host_id", "metric"], sort=False):
        newest = None
        for r in g.itertuples():
            if newest is None or r.ts >= newest - late_s * 1_000_000:
                keep.append(r.Index)
            newest = r.ts if newest is None else max(newest, r.ts)
    kept = pdf.loc[keep].copy()
    kept["period"] = kept["metric"].map({k: v * 1_000_000 for k, v in board.CADENCE_S.items()})
    kept["window"] = kept["ts"] - kept["ts"] % kept["period"]
    best = kept.sort_values(["window", "ts", "capture_id"]).groupby(["host_id", "metric", "window"]).tail(1)
    return sorted(zip(best.host_id, best.metric, best.window, best.capture_id))


def test_cadence_stream_matches_arrival_rules(spark, arrivals, data_dir):
    _, paths = arrivals
    work = run_in_two_sittings(spark, paths, lambda s, w: jobs.cadence_sample_stream(
        s, f"{w}/final", f"{w}/open", f"{w}/cp"))
    res = jobs.cadence_result(spark, f"{work}/final", f"{work}/open")
    got = sorted((r["host_id"], r["metric"], r["w"], r["capture_id"])
                 for r in res.select("*", F.unix_micros("window_start").alias("w")).collect())
    r = capture_readings(batch_captures(spark, data_dir), distinct=False, extra=["received_at"])
    pdf = r.select("capture_id", "host_id", "metric", F.unix_micros("ts").alias("ts"),
                   F.unix_micros("received_at").alias("recv")).toPandas()
    assert got == cadence_by_arrival(pdf)


def test_stream_rates_with_interval_and_state_ttl(spark, arrivals):
    from fleetbar.streaming.jobs import _duration_ms
    assert _duration_ms("1 day") == 86_400_000 and _duration_ms("30 minutes") == 1_800_000
    _, paths = arrivals
    src = tempfile.mkdtemp(prefix="fleetbar-src-")
    for p in paths:
        os.symlink(p, os.path.join(src, os.path.basename(p)))
    work = tempfile.mkdtemp(prefix="fleetbar-work-")
    stream = stream_table(spark, src, "captures", max_files_per_trigger=2)
    q = (jobs.stream_rates(stream, "MB", interval_s=3, state_ttl="1 day").writeStream.outputMode("append")
         .format("parquet").option("path", f"{work}/out").option("checkpointLocation", f"{work}/cp")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(f"{work}/out")
    assert got.count() > 0
    assert got.filter(F.abs(F.col("total_rate") * 3 * 1048576 - F.col("rx_rate") * 3 * 1048576
                            - F.col("tx_rate") * 3 * 1048576) > 1e-3).count() == 0


def test_interface_silent_for_longer_than_the_ttl_starts_afresh(spark):
    # Host 1 reports, falls silent while host 2 moves event time on, and reports again.
    samples = [(1, 0), (2, 3 * 3600), (2, 3 * 3600 + 3), (1, 3 * 3600 + 10)]
    src = tempfile.mkdtemp(prefix="fleetbar-src-")
    for i, (host, sec) in enumerate(samples):
        body = f"eth0: {1000 * (i + 1)} 0 0 0 0 0 0 0 {1000 * (i + 1)} 0 0 0 0 0 0 0"
        part = os.path.join(src, f"part-{i}.parquet")
        pq.write_table(captures_df(spark, [(i, host, sec, "net_dev", body)]).toArrow(), part)
        os.utime(part, (1_000_000 + i, 1_000_000 + i))

    def hosts_with_a_rate(state_ttl):
        work = tempfile.mkdtemp(prefix="fleetbar-work-")
        stream = stream_table(spark, src, "captures", max_files_per_trigger=1)
        jobs.bandwidth_stream(stream, f"{work}/out", f"{work}/cp", state_ttl=state_ttl).awaitTermination()
        return sorted(r["host_id"] for r in spark.read.parquet(f"{work}/out").collect())

    assert hosts_with_a_rate(None) == [1, 2]
    assert hosts_with_a_rate("1 hour") == [2]


def run_once(spark, captures, start):
    """Run a stream over one file of captures; returns its query."""
    src, work = tempfile.mkdtemp(prefix="fleetbar-src-"), tempfile.mkdtemp(prefix="fleetbar-work-")
    pq.write_table(captures.toArrow(), os.path.join(src, "part.parquet"))
    query = start(stream_table(spark, src, "captures"), work)
    query.awaitTermination()
    return query


def test_cadence_keeps_no_state_per_host(spark):
    rows = captures_df(spark, [(i, i % 50, i, "mpstat", "all 1.00 90.00") for i in range(100)])
    query = run_once(spark, rows, lambda s, w: jobs.cadence_sample_stream(s, f"{w}/final", f"{w}/open", f"{w}/cp"))
    assert not any(p["stateOperators"] for p in query.recentProgress)


def test_rates_of_many_interfaces_share_their_states(spark):
    n, body, target = 3 * jobs.RATE_SHARDS, "eth0: {0} 0 0 0 0 0 0 0 {0} 0 0 0 0 0 0 0", tempfile.mkdtemp(prefix="fleetbar-rates-")
    rows = captures_df(spark, [(2 * h + k, h, k, "net_dev", body.format(k << 20)) for h in range(n) for k in (0, 1)])
    query = run_once(spark, rows, lambda s, w: jobs.bandwidth_stream(s, f"{target}/rates", f"{w}/cp"))
    assert 0 < query.recentProgress[0]["stateOperators"][0]["numRowsTotal"] <= jobs.RATE_SHARDS
    rates = spark.read.parquet(f"{target}/rates")
    assert tuple(rates.agg(F.count("*"), F.count_distinct("host_id"), F.min("rx_rate"), F.max("rx_rate")).first()) == (n, n, 1, 1)


def test_readings_of_a_batch_are_written_adaptively_and_captures_not_cached(spark, monkeypatch):
    seen = []

    def append(rows, target, keys, partition_by):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        seen.append((rows.sparkSession.conf.get("spark.sql.adaptive.enabled"), "InMemoryRelation [capture_id#" in plan and "body#" in plan.split("InMemoryRelation")[1].split("]")[0]))

    monkeypatch.setattr(jobs, "append_new_rows", append)
    rows = captures_df(spark, [(1, 1, 0, "mpstat", "all 1.00 90.00"), (2, 1, 1, "mpstat", None)])
    run_once(spark, rows, lambda s, w: jobs.readings_stream(s, f"{w}/readings", f"{w}/quarantine", f"{w}/cp"))
    assert seen == [("true", False)] * 2
