"""Session construction and the shared working folder.

Jobs that cut lineage or keep state (streaming checkpoints, written tables)
need a folder every executor can reach.  The cluster names it in
``spark.checkpoint.dir``; we read it from the session and only fall back to a
fresh scratch folder when running in local mode with the setting absent.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "fleetbar",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings every fleetbar job assumes (UTC, AQE on)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings the operators rely on (UTC timestamps)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def prepare_for_documents(spark: SparkSession, batch_bytes: int = 2 << 20) -> SparkSession:
    """``prepare``, and hand Python steps at most ``batch_bytes`` at once.

    Spark's own limits let batches of long documents grow to 64 MB in every worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(batch_bytes))
    return prepare(spark)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  In
    local mode with neither set, a new scratch folder is created and
    registered; on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="fleetbar-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A path for job tables and stream checkpoints, e.g. ``job_folder(spark, "tables", "readings")``.

    They live below the folder in the session setting ``fleetbar.tables.dir``, so
    that a later session, release or working folder finds them again.  Where it
    is unset they go below the checkpoint folder and may end with the session.
    The optional setting ``fleetbar.run`` adds a sub-folder, to keep separate
    runs (e.g. benchmark repetitions) apart.
    """
    root = spark.conf.get("fleetbar.tables.dir", None) or work_root(spark)
    run = spark.conf.get("fleetbar.run", None)
    return os.path.join(root.rstrip("/"), "fleetbar", *([run] if run else []), *parts)
