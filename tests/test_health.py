import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from fleetbar.functions.bands import band, classify
from fleetbar.operators import board, health, parse
from fleetbar.plans.health import health_readings
from tests.conftest import at, captures_df, rows_of

MEM = "MemTotal: 1000 kB\nMemFree: 100 kB\nBuffers: 50 kB\nCached: 50 kB\nSwapCached: 500 kB\n"


def test_gauge_alert_edges(spark):
    c = captures_df(spark, [
        (1, 7, 0, "mpstat", "x all 1.00 50.01\n"), (2, 7, 0, "mpstat", "x all 1.00 50.00\n"),
        (3, 7, 0, "mpstat", "x all 1.00 20.00\n"),
        (4, 7, 0, "sensors", " temp1_input: 69.990\n"), (5, 7, 0, "sensors", " temp1_input: 70.000\n"),
        (6, 7, 0, "sensors", " temp1_input: 90.000\n"), (7, 7, 0, "sensors", " temp1_input: -5.670\n"),
        (8, 7, 0, "df", "h\n/dev/a 1G 1G 1G 90% /\n"), (9, 7, 0, "df", "h\n/dev/a 1G 1G 1G 91% /\n"),
    ])
    got = rows_of(health.gauge_alerts(parse.gauge_parse(c)), "capture_id", "metric", "band", "urgent")
    assert got == [(1, "cpu", 0, False), (2, "cpu", 1, False), (3, "cpu", 2, True),
                   (4, "temperature", 0, False), (5, "temperature", 1, False), (6, "temperature", 2, True),
                   (7, "temperature", 0, False), (8, "disk_free", 1, False), (9, "disk_free", 0, False)]
    zero = health.gauge_alerts(parse.gauge_parse(c), {"temperature": (0.0, 95.0)})
    assert rows_of(zero.filter("capture_id = 7"), "band") == [(0,)]
    assert rows_of(zero.filter("capture_id = 4"), "band") == [(1,)]


def test_memory_and_swap_usage(spark):
    c = captures_df(spark, [(1, 7, 0, "meminfo", MEM), (2, 7, 0, "meminfo", "SwapTotal: 0 kB\nSwapFree: 0 kB\n"),
                            (3, 7, 0, "meminfo", "Cached: 50 kB\nBuffers: 50 kB\nMemFree: 100 kB\nMemTotal: 1000 kB\n")])
    mem = health.usage_from_totals(health.meminfo_totals(c), "mem")
    assert rows_of(mem, "capture_id", "pct", "band") == [(1, 80.0, 1), (2, 0.0, 0), (3, 80.0, 1)]
    swap = health.usage_from_totals(health.meminfo_totals(c), "swap")
    assert rows_of(swap.filter("capture_id = 2"), "pct", "band") == [(0.0, 0)]
    grouped = health.memory_usage(parse.meminfo_parse(c), "mem")
    assert rows_of(grouped, "capture_id", "pct", "band") == rows_of(mem, "capture_id", "pct", "band")


def test_battery_rollup_cases(spark):
    c = captures_df(spark, [
        (1, 7, 0, "acpi", "Battery 0: Discharging, 55%\nBattery 1: Unknown, 0%\nBattery 2: Charging, 20%\n"),
        (2, 7, 0, "acpi", "Battery 0: Discharging, 0%\nBattery 1: Charging, 0%\n"),
        (3, 7, 0, "acpi", "Battery 0: Charging, 9%, 01:00:00 until charged\n"),
        (4, 7, 0, "acpi", ""),
        (5, 7, 0, "acpi", "Battery 0: Not charging, 80%\n"),
        (6, 7, 0, "acpi", "Battery 0: Full, 100%, 00:10:00 remaining\n"),
    ])
    cols = ("capture_id", "has_battery", "pct", "state", "minutes_left", "band", "urgent")
    got = rows_of(health.battery_rollup_of_captures(c), *cols)
    assert got == [(1, True, 37, "discharging", None, 3, False), (2, True, 0, "discharging", None, 0, True),
                   (3, True, 9, "charging", 60, 0, True), (4, False, None, None, None, None, False),
                   (5, True, 80, "charging", None, 8, False), (6, True, 100, "full", None, 8, False)]
    assert rows_of(health.battery_rollup(parse.battery_parse(c)), *cols) == got


def test_discharge_alerts_adapter_fallback(spark):
    c = captures_df(spark, [
        (1, 7, 0, "upower", "state: discharging\npercentage: 4%\n"),
        (2, 7, 10, "upower", "state: discharging\npercentage: 5%\n"),
        (3, 7, 20, "upower", "state:   unknown\npercentage:   4%\n"),
        (4, 7, 20, "ac", "Adapter 0: off-line\n"),
        (5, 7, 30, "upower", "state: unknown\npercentage: 50%\n"),
        (6, 7, 40, "upower", "state: fully-charged\npercentage: 100%\n"),
        (7, 7, 40, "ac", "Adapter 0: on-line\n"),
    ])
    got = rows_of(health.discharge_alerts(parse.battery_parse(c), c),
                  "capture_id", "direction", "level", "band", "urgent")
    assert got == [(1, "discharging", 0, 0, True), (2, "discharging", 0, 0, False),
                   (3, "discharging", 0, None, False), (5, None, 2, None, False), (6, None, 4, None, False)]


def test_scales(spark):
    df = spark.createDataFrame([(20,), (None,), (80,), (90,)], "v int")
    got = rows_of(df.select("v", band(F.col("v"), "battery_quintile").alias("q"),
                            band(F.col("v"), "battery_level").alias("l"), band(F.col("v"), "memory").alias("m")),
                  "v", "q", "l", "m")
    assert got == [(20, 0, 1, 0), (80, 3, 3, 1), (90, 4, 3, 2), (None, None, None, None)]


def test_status_board_keeps_newest_reading(spark):
    r = spark.createDataFrame([(1, 7, 10, "cpu", 90.0, 2, True), (2, 7, 20, "cpu", 30.0, 0, False),
                               (3, 7, 5, "cpu", 95.0, 2, True), (4, 8, 1, "memory", 50.0, 0, False)],
                              "capture_id long, host_id long, sec long, metric string, value double, band int, urgent boolean")
    r = r.withColumn("ts", F.timestamp_seconds("sec")).drop("sec")
    b = {x["host_id"]: x for x in board.status_board(r).collect()}
    assert b[7]["cpu_value"] == 30.0 and b[7]["any_urgent"] is False and b[7]["memory_value"] is None
    assert b[8]["memory_band"] == 0 and b[8]["cpu_value"] is None


def test_sample_at_cadence_keeps_last_per_window(spark):
    r = spark.createDataFrame([(i, 7, s, "cpu", float(s), 0, False) for i, s in enumerate([0, 19, 20, 65])],
                              "capture_id long, host_id long, sec long, metric string, value double, band int, urgent boolean")
    r = r.withColumn("ts", F.timestamp_seconds("sec")).drop("sec")
    assert rows_of(board.sample_at_cadence(r), "value") == [(19.0,), (20.0,), (65.0,)]


def test_readings_have_one_row_per_capture_and_metric(spark, data_dir):
    c = spark.read.parquet(f"{data_dir}/odd/captures.parquet")
    r = health_readings(c)
    assert r.count() == r.select("capture_id", "metric").distinct().count()


def test_urgent_episodes_are_maximal_runs(spark):
    flags = [(0, False), (1, True), (2, True), (3, False), (4, True), (5, True), (6, True)]
    r = spark.createDataFrame([(i, 7, s * 40000, "cpu", float(i), 2 if u else 0, u) for i, (s, u) in enumerate(flags)] +
                              [(100, 7, 5, "cpu", 99.0, 2, True)],
                              "capture_id long, host_id long, sec long, metric string, value double, band int, urgent boolean")
    r = r.withColumn("ts", F.timestamp_seconds("sec")).drop("sec")
    got = rows_of(board.urgent_episodes(r), "started_at", "readings", "peak_value")
    secs = [(x[0].timestamp(), x[1], x[2]) for x in got]
    assert secs == [(5.0, 3, 99.0), (160000.0, 3, 6.0)]
    trans = rows_of(board.band_transitions(r), "capture_id", "from_band", "to_band")
    assert trans == [(3, 2, 0), (4, 0, 2), (100, 0, 2)]


def test_classify_adds_a_band_column(spark):
    df = spark.createDataFrame([(49.9,), (50.0,), (80.0,), (None,)], "v double")
    assert rows_of(classify(df, "v", "cpu"), "v", "band") == [(49.9, 0), (50.0, 1), (80.0, 2), (None, None)]


def test_trouble_sequences_equal_all_pairs(spark):
    rng, start = random.Random(5), dt.datetime(2024, 3, 1)
    rows = {(f"h{rng.randrange(3)}", rng.choice(["cpu", "disk", "temperature"]), start + dt.timedelta(minutes=10 * rng.randrange(400)))
            for _ in range(150)}
    want = {}
    for first, then in itertools.permutations(["cpu", "disk", "temperature"], 2):
        hit = [(h, t) for h, m, t in rows if m == then and any(
            g == h and n == first and dt.timedelta(0) < t - u <= dt.timedelta(hours=1) for g, n, u in rows)]
        want[first, then] = (len({h for h, _ in hit}), len(hit), sum(m == then for _, m, _ in rows))
    episodes = spark.createDataFrame([*rows, *list(rows)[:9], (None, "cpu", start), ("h1", None, start)],
                                     "host_id string, metric string, started_at timestamp")
    got = {(r[0], r[1]): tuple(r[2:5]) for r in board.trouble_sequences(episodes).collect()}
    assert got == want


def test_huge_memory_sizes_count_as_read(spark):
    body = f"MemTotal: {1 << 62} kB\nMemFree: {1 << 61} kB\nCached: {1 << 60} kB\nBuffers: {1 << 60} kB\n"
    captures = spark.createDataFrame([(1, "h", dt.datetime(2024, 3, 1), "meminfo", body)],
                                     "capture_id long, host_id string, ts timestamp, probe string, body string")
    row = health.usage_from_totals(health.meminfo_totals(captures)).first()
    assert row["total_gib"] == 2.0 ** 42 and row["pct"] == 0.0
