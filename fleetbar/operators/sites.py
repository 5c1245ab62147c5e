"""Reports per site: hosts in trouble together, and the operations page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbar.functions.sequence import last_marked, max_before
from fleetbar.operators.weather import weather_conditions


def site_incidents(episodes: DataFrame, hosts: DataFrame, gap_s: int = 300) -> DataFrame:
    """Urgent episodes of a site's hosts, merged into one incident where they overlap or
    at most ``gap_s`` seconds lie between them.

    An episode opens an incident if it starts later than that after the latest
    end of all earlier ones; every other belongs to the incident before it.
    Hosts without a site are left out.
    """
    placed = episodes.join(hosts.filter(F.col("site_id").isNotNull()).select("host_id", "site_id"), "host_id")
    reach = max_before(placed, ["site_id"], ["started_at", "ended_at", "host_id", "metric"], "ended_at", "latest_end",
                       ts_col="started_at", bucket_seconds=86400)
    near = F.unix_micros("started_at") - F.unix_micros("latest_end") <= gap_s * 1_000_000
    # An opening episode comes before others of the same instant.
    joined = last_marked(reach.withColumn("joins", F.coalesce(near, F.lit(False))), ["site_id"], ["started_at", "joins"],
                         ~F.col("joins"), F.col("started_at"), "opened_at", ts_col="started_at", bucket_seconds=86400)
    return (joined.groupBy("site_id", "opened_at")
                  .agg(F.max("ended_at").alias("ended_at"), F.count_distinct("host_id").alias("hosts"),
                       F.count(F.lit(1)).alias("episodes"), F.sum("readings").alias("urgent_readings"),
                       F.array_sort(F.collect_set("metric")).alias("metrics"))
                  .withColumnRenamed("opened_at", "started_at"))


def site_overview(sites: DataFrame, hosts: DataFrame, captures: DataFrame, silent: DataFrame, board: DataFrame,
                  weather: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per site: hosts in service, silent and urgent, the present weather and the alerts in force.

    "Now" is the newest capture.  ``silent`` and ``board`` hold one row per host,
    ``weather`` the parsed observations, ``alerts`` the distinct alerts of each site.
    """
    now = captures.select(F.max("ts")).scalar()
    state = (hosts.filter(F.col("retired_at").isNull() | (F.col("retired_at") > now)).select("host_id", "site_id")
                  .join(silent.select("host_id", F.lit(True).alias("is_silent")), "host_id", "left")
                  .join(board.select("host_id", "any_urgent"), "host_id", "left")
                  .groupBy("site_id").agg(F.count(F.lit(1)).alias("in_service"), F.count_if("is_silent").alias("silent"),
                                          F.count_if("any_urgent").alias("urgent")))
    present = (weather_conditions(weather).groupBy("site_id")
               .agg(F.max_by(F.struct("condition_class", "temp_c", "observed"), F.struct("observed", "reply_id")).alias("w"))
               .select("site_id", "w.condition_class", "w.temp_c", F.timestamp_seconds("w.observed").alias("observed_at")))
    in_force = (alerts.filter((F.col("starts_at") <= now) & (F.col("ends_at") > now))
                      .groupBy("site_id").agg(F.count(F.lit(1)).alias("alerts_in_force")))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (sites.join(state, "site_id", "left").join(present, "site_id", "left").join(in_force, "site_id", "left")
                 .select("site_id", "site_name", count("in_service"), count("silent"), count("urgent"),
                         "condition_class", "temp_c", "observed_at", count("alerts_in_force")))
