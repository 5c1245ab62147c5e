"""Where jobs keep their tables: below the shared folder, one folder per input dataset."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from fleetbar.session import job_folder


def dataset_folder(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """A job table's folder, kept apart per input folder so two datasets never mix.

    A location with a scheme (``hdfs://``, ``s3a://``) doesn't depend on where the
    job was started.
    """
    place = base_dir.rstrip("/") if "://" in base_dir else os.path.abspath(base_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return job_folder(spark, "datasets", tag, *parts)
