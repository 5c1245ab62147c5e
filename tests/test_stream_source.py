"""A stream read with its default batch size takes every row."""

import os
import tempfile

from fleetbar.sources.streams import stream_table
from tests.conftest import captures_df


def test_stream_with_default_batch_size(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    captures_df(spark, [(1, 1, 0, "vpn", "/"), (2, 1, 3, "vpn", "/")]).write.parquet(f"{work}/captures.parquet")
    query = (stream_table(spark, f"{work}/captures.parquet").writeStream.format("parquet").option("path", f"{work}/out")
             .option("checkpointLocation", os.path.join(work, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(f"{work}/out").count() == 2
