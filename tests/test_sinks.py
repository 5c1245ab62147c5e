import os
import tempfile

from pyspark.sql import functions as F

from fleetbar.sources.sinks import append_new_rows, latest_snapshot, publish_snapshot, read_written, touched_partitions


def test_appends_are_idempotent_and_partitioned(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="sinks-"), "t")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, part string")
    append_new_rows(rows, target, ["id"], ["part"])
    append_new_rows(rows, target, ["id"], ["part"])
    more = spark.createDataFrame([(2, "b"), (3, "a"), (4, None)], "id long, part string")
    append_new_rows(more, target, ["id"], ["part"])
    append_new_rows(more, target, ["id"], ["part"])
    got = sorted((r["id"], r["part"]) for r in read_written(spark, target, rows.schema).collect())
    assert got == [(1, "a"), (2, "b"), (3, "a"), (4, None)]


def test_appends_read_only_touched_partitions(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="sinks-"), "t")
    rows = spark.createDataFrame([(i, f"p{i}") for i in range(6)], "id long, part string")
    append_new_rows(rows, target, ["id"], ["part"])
    touched = touched_partitions(read_written(spark, target, rows.schema), rows.filter("id in (2, 4)"), ["part"])
    assert sorted(r["id"] for r in touched.collect()) == [2, 4]
    assert "PartitionFilters: [(part" in touched._jdf.queryExecution().toString()


def test_empty_table_reads_with_its_schema(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="sinks-"), "t")
    empty = spark.createDataFrame([], "id long, part string")
    append_new_rows(empty, target, ["id"])
    append_new_rows(empty.unionByName(spark.createDataFrame([(5, "x")], empty.schema)), target, ["id"])
    assert [r["id"] for r in read_written(spark, target, empty.schema).collect()] == [5]


def test_snapshots_skip_unfinished_versions(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    first = publish_snapshot(spark.range(3), root)
    # A version folder without a commit marker, as a write that died midway leaves it.
    os.makedirs(os.path.join(root, "v0000000002"))
    assert latest_snapshot(spark, root) == first
    third = publish_snapshot(spark.range(5).withColumn("x", F.lit(1)), root)
    assert third.endswith("v0000000003") and latest_snapshot(spark, root) == third
