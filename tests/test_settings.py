from fleetbar.operators import settings
from fleetbar.sources import schemas
from tests.conftest import at, captures_df, rows_of


def changes(spark, rows):
    full = [(cid, host, at(sec), block, action, iv, inst, warn, crit, unit)
            for cid, host, sec, block, action, iv, inst, warn, crit, unit in rows]
    return spark.createDataFrame(full, schemas.BLOCK_SETTINGS)


LOG = [
    (1, 7, 0, "cpu_usage", "set", 20, None, 60.0, 90.0, None),
    (2, 7, 100, "cpu_usage", "unset", None, None, None, None, None),
    (3, 7, 200, "cpu_usage", "set", 20, None, 0.0, 10.0, None),
    (4, 7, 200, "cpu_usage", "set", 20, None, 1.0, 11.0, None),
    (5, 7, 300, "bandwidth", "set", 3, "eth0", None, None, "mb"),
    (6, 7, 300, "cpu_usage", "set", -5, None, 5.0, 5.0, None),
    (4, 7, 200, "cpu_usage", "set", 20, None, 1.0, 11.0, None),
    (7, 8, 0, "memory", "set", 20, "swap", None, None, None),
]


def test_merge_current_and_quarantine(spark):
    log = changes(spark, LOG)
    assert rows_of(settings.block_settings_merge(log), "host_id", "block", "change_id", "warn") == \
        [(7, "cpu_usage", 4, 1.0), (8, "memory", 7, None)]
    _, bad = settings.split_changes(log)
    assert rows_of(bad, "change_id", "reason") == [(5, "unknown_unit"), (6, "non_positive_interval")]


def test_merge_in_batches_equals_one_pass(spark):
    log = changes(spark, LOG)
    valid, _ = settings.split_changes(log)
    one = settings.merge_changes(None, valid)
    a = settings.merge_changes(None, valid.filter("change_id in (3, 7)"))
    b = settings.merge_changes(a, valid.filter("change_id not in (3, 7)"))
    again = settings.merge_changes(b, valid.filter("change_id not in (3, 7)"))
    cols = ("host_id", "block", "change_id", "action")
    assert rows_of(one, *cols) == rows_of(b, *cols) == rows_of(again, *cols)


def test_settings_in_force_at_capture_time(spark):
    log = changes(spark, LOG)
    c = captures_df(spark, [(10, 7, -1, "mpstat", "x"), (11, 7, 0, "mpstat", "x"), (12, 7, 150, "mpstat", "x"),
                            (13, 7, 200, "mpstat", "x"), (14, 7, 999, "mpstat", "x"), (15, 7, 5, "vpn", "x"),
                            (16, 8, 1, "meminfo", "x")])
    got = rows_of(settings.settings_in_force(c, log), "capture_id", "block", "change_id", "warn", "instance")
    assert got == [(10, "cpu_usage", None, None, None), (11, "cpu_usage", 1, 60.0, None),
                   (12, "cpu_usage", None, None, None), (13, "cpu_usage", 4, 1.0, None),
                   (14, "cpu_usage", 4, 1.0, None), (16, "memory", 7, None, "swap")]
