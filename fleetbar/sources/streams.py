"""Streaming readers with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetbar.sources import schemas
from fleetbar.sources.sinks import _fs


def stream_table(spark: SparkSession, source: str, name: str | None = None,
                 max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = 16 << 30) -> DataFrame:
    """Read a folder of Parquet files as a stream, with the declared schema of ``name``.

    ``source`` is either a folder of files (new files are picked up as they
    land) or a single ``<name>.parquet`` file, which is read through its folder
    with a file-name filter.  A micro-batch takes at most ``max_files_per_trigger``
    files or, without that, about ``max_bytes_per_trigger``, so that a backlog is
    worked off in batches of bounded size.
    """
    name = name or os.path.basename(source.rstrip("/")).removesuffix(".parquet")
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    fs, p = _fs(spark, source)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", os.path.basename(source)).parquet(os.path.dirname(source))
    return reader.parquet(source)
