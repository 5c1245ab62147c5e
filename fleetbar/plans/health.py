"""Health jobs: readings, bands and the status board from raw captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbar.operators import board, health, parse, stats
from fleetbar.plans.network import primary_rates
from fleetbar.session import prepare
from fleetbar.sources import tables


def _captures(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.captures(prepare(spark), base_dir)


def gauge_readings(captures: DataFrame, distinct: bool = True, extra=()) -> DataFrame:
    return health.gauge_alerts(parse.gauge_parse(captures, distinct, extra), extra=extra)


def upower_readings(captures: DataFrame) -> DataFrame:
    d = health.discharge_alerts(parse.battery_parse(captures), captures)
    return board.as_readings(d, "battery", F.col("pct"), F.col("band"), F.col("urgent"))


def network_readings(captures: DataFrame) -> DataFrame:
    r = primary_rates(captures).withColumn("m", F.explode(F.array(
        F.struct(F.lit("net_rx").alias("metric"), F.col("rx_rate").alias("value")),
        F.struct(F.lit("net_tx").alias("metric"), F.col("tx_rate").alias("value")))))
    return board.as_readings(r, F.col("m")["metric"], F.col("m")["value"])


def capture_readings(captures: DataFrame, distinct: bool = True, extra=()) -> DataFrame:
    """Readings that each depend on one capture alone (CPU, temperature, disk, memory,
    acpi and sysfs batteries), in one pass over the captures."""
    return health.capture_readings(captures, distinct, extra)


def health_readings(captures: DataFrame, include_upower: bool = True,
                    include_network: bool = True) -> DataFrame:
    """The long readings table of every health measure, each (capture, metric) once."""
    parts = [capture_readings(captures)]
    if include_upower:
        parts.append(upower_readings(captures))
    if include_network:
        parts.append(network_readings(captures))
    return board.union_all(parts)


def gauge_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """CPU use, temperature and free disk as readings with default warning bands and urgent flags."""
    return gauge_readings(_captures(spark, base_dir))


def memory_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Memory total, used, free and percent used per meminfo capture, with its band."""
    return health.usage_from_totals(health.meminfo_totals(_captures(spark, base_dir)), "mem")


def swap_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Swap total, used, free and percent used per meminfo capture, with its band."""
    return health.usage_from_totals(health.meminfo_totals(_captures(spark, base_dir)), "swap")


def battery_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One charge level, state and time left per acpi report, with band and urgency."""
    return health.battery_rollup_of_captures(_captures(spark, base_dir))


def discharge_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """upower reports with charging direction (adapter fallback), level, band and urgency."""
    c = _captures(spark, base_dir)
    return health.discharge_alerts(parse.battery_parse(c), c)


def band_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every parsed measure placed on each of the fixed alert scales that apply to it."""
    c = _captures(spark, base_dir)
    mem = health.usage_from_totals(health.meminfo_totals(c), "mem")
    return health.band_classify(parse.gauge_parse(c), mem, health.battery_rollup_of_captures(c),
                                parse.battery_parse(c))


def fleet_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every health measure of every host as one long readings table."""
    return health_readings(_captures(spark, base_dir))


def status_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each host's latest value and band per health metric and its network rates, side by
    side, with an urgency flag."""
    return board.status_board(health_readings(_captures(spark, base_dir)), rates=board.BOARD_RATES)


def sample_at_cadence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings thinned to the last one per host, metric and polling period."""
    return board.sample_at_cadence(health_readings(_captures(spark, base_dir)))


def stale_board_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Board metrics whose latest reading lags the host's other reports by over three periods."""
    return board.stale_board_entries(health_readings(_captures(spark, base_dir), include_network=False))


def fleet_band_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many hosts of each kind sit in each band of each health metric."""
    b = board.status_board(health_readings(_captures(spark, base_dir), include_network=False))
    return board.fleet_band_counts(b, tables.hosts(spark, base_dir))


def fleet_health_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily peak CPU, mean memory, peak temperature, lowest free disk and urgent count per host."""
    return board.fleet_health_daily(health_readings(_captures(spark, base_dir)))


def urgent_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive urgent readings per host and metric, with start, end, length and peak."""
    r = health_readings(_captures(spark, base_dir), include_network=False)
    return board.urgent_episodes(r)


def trouble_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which urgent metric usually comes before which other one, to act on the first sign."""
    return board.trouble_sequences(urgent_episodes(spark, base_dir))


def band_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of alert band per host and metric."""
    return board.band_transitions(health_readings(_captures(spark, base_dir), include_network=False))


def cpu_percentiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile CPU use per host and UTC day."""
    g = gauge_readings(_captures(spark, base_dir)).filter(F.col("metric") == "cpu")
    return stats.cpu_percentiles_approx(g)


def disk_fill_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares disk use over time per host and days until the disk is full."""
    g = gauge_readings(_captures(spark, base_dir)).filter(F.col("metric") == "disk_free")
    return stats.disk_fill_forecast(g)


def temperature_anomaly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recent chip temperatures with their z-score against each host's earlier readings."""
    g = gauge_readings(_captures(spark, base_dir)).filter(F.col("metric") == "temperature")
    return stats.temperature_anomaly(g)


def level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hosts whose usual chip temperature changed for good: a failing fan, or a moved machine."""
    return stats.level_shifts(gauge_readings(_captures(spark, base_dir)).filter(F.col("metric") == "temperature"))


def battery_runtime_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares minutes left against charge per laptop, and its full-battery runtime."""
    return stats.battery_runtime_fit(parse.battery_parse(_captures(spark, base_dir)))


def battery_health_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly full-battery runtime per laptop from its archived reports, to flag ageing batteries."""
    return stats.battery_health_trend(parse.battery_parse(tables.battery_log(prepare(spark), base_dir)))


def vpn_connected_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily share of VPN checks that found the client connected, per host."""
    return stats.vpn_connected_share(parse.link_status(_captures(spark, base_dir)))


def readings_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly count, lowest, mean and highest value and urgent readings per host and metric."""
    return board.readings_hourly(health_readings(_captures(spark, base_dir)))
