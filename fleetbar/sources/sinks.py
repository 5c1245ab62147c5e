"""Writers: idempotent appends keyed on a record id, and atomically published snapshots.

Plain Parquet has no MERGE, so an upsert-by-key that only ever *adds* rows is
an anti-join against the keys already written followed by an append.  The
anti-join reads only the partitions that the new rows touch.  Snapshots (for
tables that are replaced as a whole, like the status board) are written to a
new numbered folder and become visible only once complete.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touched_partitions(existing: DataFrame, rows: DataFrame, partition_by: list[str]) -> DataFrame:
    """The part of ``existing`` in partitions that ``rows`` may belong to.

    Only the distinct partition values come to the driver, as literals that the
    scan of ``existing`` prunes its folders by.
    """
    values = rows.agg(*(F.collect_set(c).alias(c) for c in partition_by)).first()
    for c in partition_by:
        existing = existing.filter(F.col(c).isin(values[c]) | F.col(c).isNull())
    return existing


def append_new_rows(rows: DataFrame, target: str, keys: list[str],
                    partition_by: list[str] | None = None) -> None:
    """Append the rows of ``rows`` whose ``keys`` are not yet in the table at ``target``.

    ``rows`` must already hold each key once.  Re-running with the same input
    leaves the table unchanged.  A partitioned write is rebalanced on its
    partition columns first, so adaptive execution splits a hot partition and
    coalesces small ones into files near the advisory size, instead of every
    task writing a small file into every partition.
    """
    spark = rows.sparkSession
    partition_by = partition_by or []
    if path_exists(spark, target):
        existing = read_written(spark, target, rows.schema)
        if partition_by:
            existing = touched_partitions(existing, rows, partition_by)
        written = existing.select(*(F.col(c).alias(f"written_{c}") for c in dict.fromkeys([*keys, *partition_by])))
        # Rows without a value for a partition column share a partition and are found there again.
        same = [F.col(c).eqNullSafe(F.col(f"written_{c}")) for c in partition_by]
        same += [F.col(c) == F.col(f"written_{c}") for c in keys if c not in partition_by]
        rows = rows.join(written, same, "left_anti")
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table this module wrote, with the schema it was written with (a table
    that received no rows yet may hold no data files to infer one from).  Columns
    keep the schema's order, those the table is partitioned by included."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def publish_snapshot(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the next numbered version below ``root`` and return its path.

    Readers use ``latest_snapshot``, which only sees versions whose write
    committed (Spark writes ``_SUCCESS`` last), so a reader never observes a
    half-written table.
    """
    spark = df.sparkSession
    # Numbered past every folder, committed or not: a write that died midway
    # leaves its folder behind, and it must neither be reused nor be read.
    version = (latest_version(spark, root, committed_only=False) or 0) + 1
    path = os.path.join(root, f"v{version:010d}")
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return path


def latest_version(spark: SparkSession, root: str, committed_only: bool = True) -> int | None:
    """Highest version number below ``root`` (only committed versions by default)."""
    if not path_exists(spark, root):
        return None
    fs, p = _fs(spark, root)
    best = None
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        m = re.fullmatch(r"v(\d{10})", name)
        if m and (not committed_only or fs.exists(st.getPath().suffix("/_SUCCESS"))):
            best = max(best or 0, int(m.group(1)))
    return best


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version below ``root`` (None if there is none)."""
    v = latest_version(spark, root)
    return None if v is None else os.path.join(root, f"v{v:010d}")


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``."""
    fs, p = _fs(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()) if fs.exists(p) else []


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Paths of all complete versions below ``root``, oldest first."""
    return [path for name in subfolders(spark, root) if re.fullmatch(r"v\d{10}", name)
            if path_exists(spark, os.path.join(path := os.path.join(root, name), "_SUCCESS"))]
