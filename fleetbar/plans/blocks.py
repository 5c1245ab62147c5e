"""Status-bar block jobs: each host's readings judged by its own settings in force,
written to the readings table, and the full board refresh.

A block job reads captures and the settings change log with declared schemas,
quarantines what it cannot parse, replaces its metric in the readings table and
returns its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbar.functions.bands import band
from fleetbar.functions.units import unit_bytes_col
from fleetbar.operators import board, devices, health, network, parse, settings, stats
from fleetbar.plans.paths import dataset_folder
from fleetbar.session import prepare
from fleetbar.sources import tables
from fleetbar.sources.sinks import append_new_rows, committed_versions, latest_snapshot, publish_snapshot, read_written, subfolders


READINGS_TABLE = ("capture_id bigint, host_id bigint, ts timestamp, metric string, value double, band int, "
                  "urgent boolean")


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    captures = tables.captures(spark, base_dir)
    valid, _ = settings.split_changes(tables.block_settings(spark, base_dir))
    return captures, valid


def _quarantine(spark: SparkSession, base_dir: str, captures: DataFrame, probes) -> None:
    rejects = parse.rejected_captures(captures.filter(F.col("probe").isin(list(probes))))
    append_new_rows(rejects, dataset_folder(spark, base_dir, "quarantine"), ["source", "record_id"], ["source"])


def _replace(spark: SparkSession, base_dir: str, rows: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Publish a table anew and return what was written.

    A job computes all its rows from the captures and settings as they are now,
    so late captures and back-dated settings also correct earlier rows.
    """
    path = publish_snapshot(rows, dataset_folder(spark, base_dir, name), partition_by)
    return read_written(spark, path, rows.schema)


def _replace_readings(spark: SparkSession, base_dir: str, readings: DataFrame) -> DataFrame:
    """Publish the readings of one or more metrics; those of other metrics stay (see ``latest_readings``)."""
    return _replace(spark, base_dir, readings.select(*board.READING_COLS), "readings", ("metric",))


def latest_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readings table: each metric as the last job that computed it left it."""
    root = dataset_folder(spark, base_dir, "readings")
    newest: dict[str, str] = {}
    for version in committed_versions(spark, root):
        newest |= {folder.rpartition("=")[2]: version for folder in subfolders(spark, version)}
    parts = [read_written(spark, version, READINGS_TABLE).filter(F.col("metric") == metric) for metric, version in sorted(newest.items())]
    return board.union_all(parts) if parts else spark.createDataFrame([], READINGS_TABLE)


# ------------------------------------------------------------------ computations

JUDGED_PROBES = ("mpstat", "sensors", "df", "meminfo", "acpi", "sysfs")


def judged_captures(captures: DataFrame, valid: DataFrame) -> DataFrame:
    """Every CPU, temperature, disk, memory and acpi/sysfs battery capture, judged by
    its host's settings in force, in one pass: each capture's measures are
    computed once (``capture_measures``), one interval join attaches the
    settings of the capture's block, and one projection derives every block's
    columns.  Single-block jobs filter this plan by probe, and the filter
    reaches the scan."""
    pairs = []
    for k, v in settings.PROBE_BLOCK.items():
        pairs += [F.lit(k), F.lit(v)]
    q = (health.capture_measures(captures, JUDGED_PROBES)
               .withColumn("block", F.try_element_at(F.create_map(*pairs), F.col("probe")))
               .distinct())
    j = settings.attach_settings(q, F.col("block"), valid)
    pr = F.col("probe")
    warn = (F.when(pr == "mpstat", F.coalesce("warn", F.lit(50.0)))
             .when(pr == "sensors", F.coalesce("warn", F.lit(70.0)))
             .when(pr == "df", F.coalesce("warn", F.lit(10.0))))
    crit = (F.when(pr == "mpstat", F.coalesce("crit", F.lit(80.0)))
             .when(pr == "sensors", F.coalesce("crit", F.lit(90.0))))
    _, gauge_value, gauge_band, gauge_urgent = health.gauge_reading(F.col("g_metric"), F.col("g_value"),
                                                                    (warn, crit), (warn, crit), warn)
    kind = F.when(F.col("instance") == "swap", "swap").otherwise("mem")
    swap = kind == "swap"
    total = F.when(swap, F.col("SwapTotal")).otherwise(F.col("MemTotal"))
    free = F.when(swap, F.col("SwapFree")).otherwise(F.col("MemFree") + F.col("Buffers") + F.col("Cached"))
    mem_pct = F.when(total > 0, (total - free) / total * 100).otherwise(F.lit(0.0))
    roll, cap = F.col("roll"), F.col("cap")
    is_gauge = pr.isin(*parse.GAUGE_PROBES)
    metric = (F.when(pr == "mpstat", "cpu").when(pr == "sensors", "temperature").when(pr == "df", "disk_free")
               .when(pr == "meminfo", "memory").otherwise("battery"))
    value = (F.when(is_gauge, gauge_value).when(pr == "meminfo", mem_pct)
              .when(pr == "acpi", roll["pct"].cast("double")).when(pr == "sysfs", cap.cast("double")))
    band_ = (F.when(is_gauge, gauge_band).when(pr == "meminfo", band(mem_pct, "memory"))
              .when(pr == "acpi", roll["band"]).when(pr == "sysfs", health.sysfs_band(cap)))
    urgent = F.when(is_gauge, gauge_urgent).when(pr == "acpi", roll["urgent"]).otherwise(F.lit(False))
    state = F.when(pr == "acpi", roll["state"]).when(pr == "sysfs", F.lower(F.col("cap_state")))
    return j.select(
        "capture_id", "host_id", "ts", "probe", metric.alias("metric"), value.alias("value"),
        band_.cast("int").alias("band"), urgent.alias("urgent"), warn.alias("warn"), crit.alias("crit"),
        F.col("detail").alias("avail"), F.when(pr == "meminfo", kind).alias("kind"),
        (total / health.GIB_KB).alias("total_gib"), ((total - free) / health.GIB_KB).alias("used_gib"),
        F.when(pr == "acpi", roll["has_battery"]).otherwise(F.lit(True)).alias("has_battery"),
        state.alias("state"))


def cpu_block_rows(captures: DataFrame, valid: DataFrame) -> DataFrame:
    j = judged_captures(captures.filter(F.col("probe") == "mpstat"), valid)
    return j.select("capture_id", "host_id", "ts", "value", "warn", "crit", "band", "urgent")


def temperature_block_rows(captures: DataFrame, valid: DataFrame) -> DataFrame:
    j = judged_captures(captures.filter(F.col("probe") == "sensors"), valid)
    return j.select("capture_id", "host_id", "ts", "value", "warn", "crit", "band", "urgent")


def disk_block_rows(captures: DataFrame, valid: DataFrame) -> DataFrame:
    j = judged_captures(captures.filter(F.col("probe") == "df"), valid)
    return j.select("capture_id", "host_id", "ts", F.col("value").alias("free_pct"), "avail",
                    F.col("warn").alias("low_mark"), "band")


def memory_block_rows(captures: DataFrame, valid: DataFrame) -> DataFrame:
    j = judged_captures(captures.filter(F.col("probe") == "meminfo"), valid)
    return j.select("capture_id", "host_id", "ts", "kind", "total_gib", "used_gib",
                    F.col("value").alias("pct"), "band")


def _upower_rows(captures: DataFrame) -> DataFrame:
    bats = parse.battery_parse(captures.filter(F.col("probe").isin("upower", "ac")))
    return health.discharge_alerts(bats, captures).select(
        "capture_id", "host_id", "ts", F.lit("upower").alias("format"), F.lit(True).alias("has_battery"),
        F.col("pct").cast("double").alias("value"), F.col("direction").alias("state"), "band", "urgent")


def battery_block_rows(captures: DataFrame, valid: DataFrame) -> DataFrame:
    """acpi and sysfs reports from the shared pass (no setting changes them), upower
    from ``discharge_alerts``."""
    j = judged_captures(captures.filter(F.col("probe").isin("acpi", "sysfs")), valid)
    own = j.select("capture_id", "host_id", "ts", F.col("probe").alias("format"), "has_battery", "value",
                   "state", "band", "urgent")
    return board.union_all([own, _upower_rows(captures)])


def bandwidth_block_rows(captures: DataFrame, valid: DataFrame) -> DataFrame:
    """Rates on each host's chosen interface (setting, else primary) in its chosen unit."""
    current = settings.current_settings(settings.deciding_changes(valid)).filter(
        F.col("block") == "bandwidth").select("host_id", F.col("instance").alias("set_iface"), "unit")
    primary = network.primary_interfaces(captures).withColumnRenamed("iface", "primary_iface")
    choice = (primary.join(current, "host_id", "full")
                     .select("host_id", F.coalesce("set_iface", "primary_iface").alias("iface"),
                             F.coalesce("unit", F.lit("MB")).alias("unit"))
                     .filter(F.col("iface").isNotNull()))
    counters = parse.net_counter_parse(captures, distinct=False).join(choice, ["host_id", "iface"])
    deltas = network.counter_deltas(counters)
    per_unit = unit_bytes_col(F.col("unit"))
    rx = F.col("rx_delta") / per_unit / F.col("elapsed_s")
    tx = F.col("tx_delta") / per_unit / F.col("elapsed_s")
    return deltas.select("capture_id", "host_id", "iface", "ts", "unit", rx.alias("rx_rate"),
                         tx.alias("tx_rate"), (rx + tx).alias("total_rate"))


def block_readings(captures: DataFrame, valid: DataFrame) -> DataFrame:
    """Readings of every block, judged by each host's settings in force: one pass with
    one settings join for CPU, temperature, disk, memory and acpi/sysfs batteries,
    plus the upower reports."""
    j = judged_captures(captures, valid).filter(F.col("has_battery"))
    up = _upower_rows(captures)
    return board.union_all([j.select(*board.READING_COLS),
                            board.as_readings(up, "battery", F.col("value"), F.col("band"), F.col("urgent"))])


# ------------------------------------------------------------------ jobs

def cpu_block(spark: SparkSession, base_dir: str) -> DataFrame:
    """CPU readings judged by each host's own thresholds in force, written to the readings table."""
    captures, valid = _inputs(spark, base_dir)
    _quarantine(spark, base_dir, captures, ["mpstat"])
    rows = _replace(spark, base_dir, cpu_block_rows(captures, valid), "cpu_block")
    _replace_readings(spark, base_dir, board.as_readings(rows, "cpu", F.col("value"), F.col("band"), F.col("urgent")))
    return rows


def temperature_block(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chip temperature readings judged by each host's thresholds in force."""
    captures, valid = _inputs(spark, base_dir)
    _quarantine(spark, base_dir, captures, ["sensors"])
    rows = _replace(spark, base_dir, temperature_block_rows(captures, valid), "temperature_block")
    _replace_readings(spark, base_dir, board.as_readings(rows, "temperature", F.col("value"), F.col("band"),
                                                       F.col("urgent")))
    return rows


def disk_block(spark: SparkSession, base_dir: str) -> DataFrame:
    """Root-disk free space with each host's low-space mark in force."""
    captures, valid = _inputs(spark, base_dir)
    _quarantine(spark, base_dir, captures, ["df"])
    rows = _replace(spark, base_dir, disk_block_rows(captures, valid), "disk_block")
    _replace_readings(spark, base_dir, board.as_readings(rows, "disk_free", F.col("free_pct"), F.col("band")))
    return rows


def memory_block(spark: SparkSession, base_dir: str) -> DataFrame:
    """Memory or swap use per capture, as each host's memory setting asks."""
    captures, valid = _inputs(spark, base_dir)
    rows = _replace(spark, base_dir, memory_block_rows(captures, valid), "memory_block")
    _replace_readings(spark, base_dir, board.as_readings(rows, "memory", F.col("pct"), F.col("band")))
    return rows


def battery_block(spark: SparkSession, base_dir: str) -> DataFrame:
    """One battery reading per report of all three formats, with band and urgency."""
    captures, valid = _inputs(spark, base_dir)
    _quarantine(spark, base_dir, captures, parse.BATTERY_PROBES)
    rows = _replace(spark, base_dir, battery_block_rows(captures, valid), "battery_block")
    _replace_readings(spark, base_dir, board.as_readings(rows.filter(F.col("has_battery")), "battery",
                                                       F.col("value"), F.col("band"), F.col("urgent")))
    return rows


def bandwidth_block(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rates on each host's chosen interface in its chosen unit."""
    captures, valid = _inputs(spark, base_dir)
    return _replace(spark, base_dir, bandwidth_block_rows(captures, valid), "bandwidth_rates")


def vpn_block(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the per-capture VPN status table, publish the latest status per host, return it."""
    captures, _ = _inputs(spark, base_dir)
    status_dir = dataset_folder(spark, base_dir, "vpn_status")
    status = parse.link_status(captures)
    append_new_rows(status, status_dir, ["capture_id"])
    latest = stats.vpn_latest(read_written(spark, status_dir, status.schema))
    path = publish_snapshot(latest, dataset_folder(spark, base_dir, "vpn_latest"))
    return read_written(spark, path, latest.schema)


def status_bar_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full refresh: quarantine, replace all block readings, publish the board atomically."""
    captures, valid = _inputs(spark, base_dir)
    _quarantine(spark, base_dir, captures, parse.PARSED_PROBES)
    readings = _replace_readings(spark, base_dir, block_readings(captures, valid))
    board_df = board.status_board(readings)
    path = publish_snapshot(board_df, dataset_folder(spark, base_dir, "board"))
    return read_written(spark, path, board_df.schema)


def block_settings_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold the change log into the settings state, quarantine invalid changes,
    publish the current settings table and return it."""
    prepare(spark)
    valid, invalid = settings.split_changes(tables.block_settings(spark, base_dir))
    append_new_rows(invalid, dataset_folder(spark, base_dir, "settings_quarantine"), ["change_id"])
    state_root = dataset_folder(spark, base_dir, "settings_state")
    previous = latest_snapshot(spark, state_root)
    state = settings.merge_changes(read_written(spark, previous, settings.STATE_SCHEMA) if previous else None,
                                   valid)
    path = publish_snapshot(state, state_root)
    return _replace(spark, base_dir, settings.current_settings(read_written(spark, path, settings.STATE_SCHEMA)), "current_settings")


def settings_in_force(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each health or network capture, its host's settings that applied at capture time."""
    prepare(spark)
    return settings.settings_in_force(tables.captures(spark, base_dir), tables.block_settings(spark, base_dir))


def settings_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of a host's block settings, with the values before and after it."""
    return settings.settings_change_audit(tables.block_settings(prepare(spark), base_dir))


def missing_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current settings naming an interface, sensor chip or battery that the host never reported."""
    captures, valid = _inputs(spark, base_dir)
    return devices.missing_devices(settings.current_settings(settings.deciding_changes(valid)), captures)


def device_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of the very battery and sensor chip that each host's settings name; captures
    without one are set aside with a reason."""
    readings, aside = devices.device_readings(*_inputs(spark, base_dir))
    _replace(spark, base_dir, aside, "device_quarantine")
    return _replace(spark, base_dir, readings, "device_readings")


def battery_daily_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily lowest, highest and last charge per host, with urgent reports."""
    captures, valid = _inputs(spark, base_dir)
    return stats.battery_daily_range(battery_block_rows(captures, valid))


def battery_discharge_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and greatest battery drain per hour over consecutive discharging reports."""
    captures, valid = _inputs(spark, base_dir)
    return stats.battery_discharge_rate(battery_block_rows(captures, valid))
