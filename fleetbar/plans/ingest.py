"""Ingest jobs: load captures, parse each probe family, quarantine what cannot be parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbar.operators import parse
from fleetbar.plans.paths import dataset_folder
from fleetbar.session import prepare
from fleetbar.sources import tables
from fleetbar.sources.sinks import append_new_rows, read_written

CAPTURE_COLUMNS = ["capture_id", "host_id", "ts", "received_at", "probe", "body"]
CAPTURES_TABLE = ("capture_id bigint, host_id bigint, ts timestamp, received_at timestamp, probe string, "
                  "body string, day date")


def load_captures(captures: DataFrame) -> DataFrame:
    """Each capture once, columns unchanged, plus ``day`` (UTC date of ``ts``)."""
    return (captures.dropDuplicates(["capture_id"])
                    .select(*CAPTURE_COLUMNS, F.to_date("ts").alias("day")))


def write_captures(captures: DataFrame, target: str) -> None:
    """Merge captures into the table at ``target``, partitioned by probe and day.

    Rows whose capture_id is already present are skipped, so re-running a load
    or re-delivering captures adds nothing.
    """
    append_new_rows(load_captures(captures), target, ["capture_id"], ["probe", "day"])


def captures_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load raw captures into the clean captures table and return its content."""
    prepare(spark)
    target = dataset_folder(spark, base_dir, "captures")
    write_captures(tables.captures(spark, base_dir), target)
    return read_written(spark, target, CAPTURES_TABLE)


def net_counter_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per interface line of /proc/net/dev captures, with received and sent byte counters."""
    return parse.net_counter_parse(tables.captures(prepare(spark), base_dir))


def meminfo_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per ``Name: value`` line of /proc/meminfo captures; the first line of a name wins."""
    return parse.meminfo_parse(tables.captures(prepare(spark), base_dir))


def gauge_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """CPU idle, chip temperature (cut to one decimal) and root-disk use, one value per capture."""
    return parse.gauge_parse(tables.captures(prepare(spark), base_dir))


def battery_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """acpi, upower and sysfs battery reports as one table of battery units."""
    return parse.battery_parse(tables.captures(prepare(spark), base_dir))


def weather_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived weather replies of both shapes as typed observations."""
    return parse.weather_parse(tables.weather_replies(prepare(spark), base_dir))


def link_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """VPN client status per capture (connected, disconnected, error, unknown) and pending client updates."""
    return parse.link_status(tables.captures(prepare(spark), base_dir))


def rejected_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine job: write the rejected captures and replies, and return them."""
    prepare(spark)
    rejects = parse.rejected_records(tables.captures(spark, base_dir),
                                     tables.weather_replies(spark, base_dir))
    target = dataset_folder(spark, base_dir, "quarantine")
    append_new_rows(rejects, target, ["source", "record_id"], ["source"])
    return read_written(spark, target, rejects.schema)
