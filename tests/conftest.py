import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from fleetbar.session import build_session
from fleetbar.sources import schemas

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = build_session("local[*]", "fleetbar-tests", shuffle_partitions=8)
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetbar-tests-"))
    # Each test session writes its job tables to a folder of its own.
    s.conf.set("fleetbar.run", os.path.basename(tempfile.mkdtemp(prefix="tests-")))
    yield s


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def captures_df(spark, rows):
    """rows: (capture_id, host_id, seconds after the epoch, probe, body[, received seconds])."""
    full = []
    for r in rows:
        cid, host, sec, probe, body = r[:5]
        recv = r[5] if len(r) > 5 else sec
        full.append((cid, host, at(sec), at(recv), probe, body))
    return spark.createDataFrame(full, schemas.CAPTURES)


def rows_of(df, *cols, order=None):
    out = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((x is None, x) for x in t)) if order is None else out
