import os
import tempfile

from fleetbar.sources import tables


def test_tables_are_read_with_declared_schemas(spark, data_dir):
    c = tables.captures(spark, f"{data_dir}/sf0.001")
    assert [f.name for f in c.schema.fields] == ["capture_id", "host_id", "ts", "received_at", "probe", "body"]
    assert c.schema["ts"].dataType.typeName() == "timestamp"
