"""Readers for the telemetry tables.

Every table is read with its declared schema, so a drifting file fails loudly
instead of being re-typed by inference.  Column pruning and filters applied
after ``read_table`` reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetbar.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir`` (a file or folder of Parquet)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw probe output."""
    return read_table(spark, base_dir, "captures")


def hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "hosts")


def sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sites")


def weather_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived JSON replies."""
    return read_table(spark, base_dir, "weather_replies")


def trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layout documents."""
    return read_table(spark, base_dir, "trees")


def workspaces(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "workspaces")


def block_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "block_settings")


def battery_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived ``acpi`` reports of laptops, in the columns of raw captures."""
    return read_table(spark, base_dir, "battery_log").selectExpr(
        "report_id AS capture_id", "host_id", "taken_at AS ts", "'acpi' AS probe", "body")
