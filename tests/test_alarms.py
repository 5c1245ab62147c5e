"""Live alarms over arrivals cut into files, with a restart halfway, against plain loops."""

import collections

from pyspark.sql import functions as F

from fleetbar.operators import health, parse
from fleetbar.streaming import alarms
from tests.conftest import at, captures_df
from tests.test_streaming import arrivals, batch_captures, run_in_two_sittings  # arrivals is a fixture

MINUTE = 60_000_000


def test_low_batteries_wait_for_the_adapter(spark, arrivals, data_dir):
    _, paths = arrivals
    work = run_in_two_sittings(spark, paths, lambda s, w: alarms.live_discharge_alerts(s, f"{w}/alerts", f"{w}/waiting", f"{w}/cp"))
    got = alarms.discharge_alerts_so_far(spark, f"{work}/alerts", f"{work}/waiting").collect()

    c = batch_captures(spark, data_dir)
    received = {r["capture_id"]: r["us"] for r in c.select("capture_id", F.unix_micros("received_at").alias("us")).collect()}
    adapters = collections.defaultdict(dict)
    for r in c.filter("probe = 'ac' and body is not null").collect():
        for word in ("on-line", "off-line"):
            if r["body"].partition(":")[2].split()[:1] == [word]:
                adapters[r["host_id"], r["ts"]][r["capture_id"]] = word
    low = {r["capture_id"]: (r, "acpi", r["pct"] < 10) for r in health.battery_rollup_of_captures(c).collect() if r["state"] == "discharging" and r["pct"] < 20}
    for r in parse.battery_parse(c).filter("format <> 'acpi'").collect():
        if (r["state"] or "").lower() == "discharging" and r["pct"] < 20:
            low[r["capture_id"]] = (r, r["format"], r["format"] == "upower" and r["pct"] < 5)
    want = {}
    for i, (r, kind, urgent) in low.items():
        near = [k for k in adapters[r["host_id"], r["ts"]] if abs(received[k] - received[i]) <= 10 * MINUTE]
        want[i] = (r["host_id"], r["ts"], kind, r["pct"], urgent, adapters[r["host_id"], r["ts"]][min(near)] if near else None)
    assert len(got) == len(want) and {r["capture_id"]: tuple(r)[1:] for r in got} == want
    assert {w[-1] for w in want.values()} > {None}


def test_adapter_of_another_time_does_not_count(spark, tmp_path):
    upower = "  state: discharging\n  percentage: 3%\n"
    rows = [(1, 1, 0, "upower", upower, 0), (2, 1, 0, "ac", "Adapter 0: off-line", 601), (3, 1, 5, "ac", "Adapter 0: on-line", 610),
            (4, 2, 0, "ac", "Adapter 0: on-line", 700), (5, 2, 0, "upower", upower, 1300), (6, 2, 0, "ac", "Adapter 0: off-line", 1301), (7, 3, 9, "vpn", "", 9000)]
    for row in rows:
        captures_df(spark, [row]).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(captures_df(spark, rows).schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    alarms.live_discharge_alerts(stream, str(tmp_path / "alerts"), str(tmp_path / "waiting"), str(tmp_path / "cp")).awaitTermination()
    final = spark.read.parquet(str(tmp_path / "alerts"))
    assert sorted((r["capture_id"], r["adapter"], r["urgent"]) for r in final.collect()) == [(1, None, True), (5, "on-line", True)]


def test_silences_open_and_close(spark, arrivals, data_dir):
    _, paths = arrivals
    pdf = arrivals[0]
    ids = sorted(int(h) for h in pdf["host_id"].unique())
    # Every fifth host is not enrolled, and every seventh was retired in the middle of the week.
    hosts = spark.createDataFrame([(h, at(3 * 86400) if i % 7 == 0 else None) for i, h in enumerate(ids) if i % 5], "host_id long, retired_at timestamp")
    work = run_in_two_sittings(spark, paths, lambda s, w: alarms.silence_alarms(s, hosts, f"{w}/closed", f"{w}/seen", f"{w}/cp"))
    got = alarms.silences_so_far(spark, hosts, f"{work}/closed", f"{work}/seen").select(
        "host_id", *(F.unix_micros(c) for c in ("last_received_at", "alarm_at", "resumed_at"))).collect()

    seen = collections.defaultdict(set)
    for r in batch_captures(spark, data_dir).select("host_id", F.unix_micros("received_at").alias("us")).collect():
        seen[r["host_id"]].add(r["us"])
    end = max(map(max, seen.values()))
    retired = {r["host_id"]: r["us"] for r in hosts.select("host_id", F.unix_micros("retired_at").alias("us")).collect()}
    want = set()
    for host in retired:
        times = sorted(seen[host])
        for a, b in zip(times, [*times[1:], None]):
            alarm = a + 60 * MINUTE
            if alarm < (end if b is None else b) and not (retired[host] is not None and retired[host] <= alarm):
                want.add((host, a, alarm, b))
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert any(w[3] is None for w in want) and any(w[3] for w in want)
