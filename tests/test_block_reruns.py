"""Running a block job again after its inputs changed gives what a first run would."""

from fleetbar.operators import parse
from fleetbar.plans import blocks
from fleetbar.sources import schemas
from tests.conftest import at, captures_df, rows_of

NET = "Inter-|   Receive\n face |bytes\n  eth0: {0} 0 0 0 0 0 0 0 {0} 0 0 0 0 0 0 0\n wlan0: {1} 0 0 0 0 0 0 0 {1} 0 0 0 0 0 0 0\n"
MPSTAT = "12:00:01 AM  all  1.00  0.00  0.00  0.00  0.00  0.00  0.00  0.00  0.00  40.00"


def write(spark, folder, captures, changes):
    captures_df(spark, captures).write.mode("overwrite").parquet(f"{folder}/captures.parquet")
    spark.createDataFrame(changes, schemas.BLOCK_SETTINGS).write.mode("overwrite").parquet(f"{folder}/block_settings.parquet")


def test_rerun_equals_a_first_run(spark, tmp_path):
    captures = [(1, 5, 0, "net_dev", NET.format(0, 0)), (3, 5, 100, "net_dev", NET.format(10**8, 10**7)), (4, 5, 100, "mpstat", MPSTAT)]
    change = lambda i, sec, block, instance, warn, crit: (i, 5, at(sec), block, "set", 5, instance, warn, crit, "MB" if block == "bandwidth" else None)
    changes = [change(1, -100, "bandwidth", "eth0", None, None)]
    # A late sample between the two, another interface, and a back-dated threshold.
    late = [*captures, (2, 5, 90, "net_dev", NET.format(9 * 10**7, 10**6), 500)]
    changed = [*changes, change(2, -50, "bandwidth", "wlan0", None, None), change(3, -50, "cpu_usage", None, 10.0, 20.0)]
    again, fresh = str(tmp_path / "again"), str(tmp_path / "fresh")
    write(spark, again, captures, changes)
    before = rows_of(blocks.cpu_block(spark, again), "capture_id", "warn")
    assert rows_of(blocks.bandwidth_block(spark, again), "capture_id", "iface") == [(3, "eth0")]
    write(spark, again, late, changed)
    write(spark, fresh, late, changed)
    for job in (blocks.bandwidth_block, blocks.cpu_block, blocks.status_bar_refresh):
        a, b = job(spark, again), job(spark, fresh)
        assert rows_of(a, *a.columns) == rows_of(b, *b.columns)
    assert rows_of(blocks.cpu_block(spark, again), "capture_id", "warn") != before
    assert rows_of(blocks.latest_readings(spark, again), "capture_id", "metric") == [(4, "cpu")]


def test_oversized_numbers_stop_no_job(spark):
    # Made-up bodies with numbers that no machine reports.
    huge = "9" * 18
    rows = captures_df(spark, [(1, 1, 0, "acpi", "Battery 0: Discharging, 5%, 99999999:10 x"),
                               (2, 1, 0, "meminfo", "\n".join(f"{k}: {huge} kB" for k in ("MemTotal", "MemFree", "Buffers", "Cached") for _ in range(20))),
                               (3, 1, 0, "net_dev", NET.format("-9223372036854775807", 1)), (4, 1, 9, "net_dev", NET.format("9223372036854775807", 2))])
    assert parse.rejected_captures(rows).count() == 0
    from fleetbar.operators import health, network
    assert health.capture_readings(rows).count() == 2
    assert network.counter_rate(parse.net_counter_parse(rows)).count() == 1
