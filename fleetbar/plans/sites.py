"""Jobs that report on whole sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetbar.operators import board, delivery, parse, sites, weather
from fleetbar.plans.health import health_readings, urgent_episodes
from fleetbar.session import prepare
from fleetbar.sources import tables


def site_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Urgent episodes of a site's hosts that happen together, merged into one incident."""
    return sites.site_incidents(urgent_episodes(spark, base_dir), tables.hosts(spark, base_dir))


def site_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site: hosts in service, silent and urgent, the present weather and alerts in force."""
    captures, hosts = tables.captures(prepare(spark), base_dir), tables.hosts(spark, base_dir)
    observed = parse.weather_parse(tables.weather_replies(spark, base_dir))
    return sites.site_overview(tables.sites(spark, base_dir), hosts, captures, delivery.silent_hosts(hosts, captures),
                               board.status_board(health_readings(captures, include_network=False)), observed,
                               weather.weather_alert_log(observed))
