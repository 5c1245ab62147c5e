"""Network jobs: rates, primary interfaces and traffic roll-ups from raw captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetbar.operators import network, parse
from fleetbar.session import prepare
from fleetbar.sources import tables


def _captures(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.captures(prepare(spark), base_dir)


def counter_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reset-aware MB/s per host and interface over every parsed counter sample."""
    c = _captures(spark, base_dir)
    return network.counter_rate(parse.net_counter_parse(c, distinct=False))


def primary_interface(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counter rows of each host's primary interface, the one of its first default route."""
    c = _captures(spark, base_dir)
    return network.primary_interface(parse.net_counter_parse(c), c)


def primary_rates(captures: DataFrame, unit: str = "MB") -> DataFrame:
    """Rates on each host's primary interface (the network part of the readings)."""
    counters = network.primary_interface(parse.net_counter_parse(captures, distinct=False), captures)
    return network.counter_rate(counters, unit=unit)


def interface_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interfaces each host has reported, with first and last sighting and sample count."""
    return network.interface_inventory(parse.net_counter_parse(_captures(spark, base_dir)))


def counter_resets(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each host's interface counters went backwards (reboots, wraps)."""
    return network.counter_resets(parse.net_counter_parse(_captures(spark, base_dir), distinct=False))


def reset_aware_daily_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes received and sent per host, interface and UTC day, over valid sample pairs only."""
    return network.reset_aware_daily_bytes(
        parse.net_counter_parse(_captures(spark, base_dir), distinct=False))


def interface_rate_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host, interface and UTC day, the busiest 3-second windows for receiving and sending."""
    return network.interface_rate_peaks(parse.net_counter_parse(_captures(spark, base_dir), distinct=False))


def top_talkers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten hosts that moved the most bytes each UTC day, loopback excluded."""
    return network.top_talkers_daily(parse.net_counter_parse(_captures(spark, base_dir), distinct=False))


def hourly_site_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes per site and UTC hour on hosts' primary interfaces."""
    c = _captures(spark, base_dir)
    counters = network.primary_interface(parse.net_counter_parse(c, distinct=False), c)
    return network.hourly_site_traffic(counters, tables.hosts(spark, base_dir))


def site_peak_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The highest combined traffic of each site's hosts at one moment, to size the site's uplink."""
    c = _captures(spark, base_dir)
    counters = network.primary_interface(parse.net_counter_parse(c, distinct=False), c)
    return network.site_peak_load(counters, tables.hosts(spark, base_dir))


def primary_interface_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change of a host's default-route interface over time."""
    return network.primary_interface_history(_captures(spark, base_dir))


def rate_percentiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate fleet-wide median and 99th percentile throughput per UTC hour."""
    return network.rate_percentiles_approx(primary_rates(_captures(spark, base_dir)))
