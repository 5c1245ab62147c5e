"""Shared helpers: bounded Arrow slices, word hashes, lineage cuts and size-checked broadcasts."""

from __future__ import annotations

import gc
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbar.session import work_root

#: A side of a join is broadcast only when it was counted to be at most this large.
BROADCAST_ROWS = 500_000
#: Words of 64 bits in the bitmap that tells which rows a large join may need.
FILTER_WORDS = 1 << 21


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (a Parquet file or folder) below ``base_dir``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, so a lost executor costs no recomputation."""
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint(eager=True)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and broadcasts of finished steps now.

    Spark does so once its driver's collector finds them unused, which a driver
    with free memory may not do for half an hour.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a materialised, narrow ``df`` for broadcasting if it has at most ``max_rows`` rows.

    Beyond that size the hint is left out and Spark joins by shuffling.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which every row of the one column of 64-bit ``hashes`` sets a bit."""
    size = FILTER_WORDS // 16

    def dense(rows: pa.Table) -> pa.Table:
        words = np.zeros(size, np.int64)
        words[rows["word"].to_numpy() % size] = rows["bits"].to_numpy()
        return pa.table({"part": rows["part"][:1], "bits": pa.array([words.tobytes()], pa.binary())})

    name = hashes.columns[0]
    words = hashes.groupBy(F.pmod(F.col(name), F.lit(FILTER_WORDS)).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(`{name}`, 58)))")).alias("bits"))
    found = np.zeros((16, size), np.uint64)
    for part, bits in words.withColumn("part", F.expr(f"word div {size}")).groupBy("part").applyInArrow(dense, "part long, bits binary").collect():
        found[part] = np.frombuffer(bits, np.uint64)
    return found.ravel()


def may_be_in(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` (unsigned) may be among those that made the bitmap; false is certain."""
    return (words[(hashes & np.uint64(FILTER_WORDS - 1)).astype(np.int64)] >> (hashes >> np.uint64(58)) & np.uint64(1)).astype(bool)


def held_out(doc_id) -> F.Column:
    """True for the quarter of documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut Arrow batches into runs of rows with about ``max_bytes`` of text each.

    Yields the run and its text with null as ``""``.  One text longer than the
    limit makes a run of its own, so memory follows the longest text.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        if texts.type != pa.string():
            texts = texts.cast(pa.string())
        texts = pc.fill_null(texts, "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(texts):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a run of texts and the offsets of each text in them."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets.astype(np.int64) - offsets[0]


def from_bytes(raw: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``text_bytes``."""
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(raw)])


def words_of(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The words between ASCII white space: distinct words, each word's place in them, each text's offsets."""
    words = pc.ascii_split_whitespace(texts)
    flat = words.flatten()
    bounds = np.asarray(words.offsets, dtype=np.int64)
    bounds = bounds - bounds[0]
    filled = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    kept = np.concatenate([[0], np.cumsum(filled)])
    coded = flat.dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)[filled], kept[bounds]


def hashes(words: list[str]) -> np.ndarray:
    """64-bit hashes of strings."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def sums_per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets (0 for an empty row)."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def add_vectors(vectors: DataFrame, dtype: str, branches: int = 16) -> DataFrame:
    """Add up the partial vectors of every ``branches`` neighbouring branches, which become one."""
    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), dtype) for x in rows["counts"])
        return pa.table({"shard": rows["shard"][:1], "branch": rows["branch"][:1], "counts": pa.array([total.astype(dtype).tobytes()], pa.binary())})

    return cut_lineage(vectors.select("shard", F.floor(F.col("branch") / branches).cast("long").alias("branch"), "counts")
                       .groupBy("shard", "branch").applyInArrow(add, "shard long, branch long, counts binary"))


def sum_vectors(vectors: DataFrame, dtype: str, branches: int = 16) -> DataFrame:
    """Add up partial vectors in a tree, so that no task ever holds more than a few.

    ``vectors`` has ``shard``, ``branch`` (numbered from 0) and ``counts``, the bytes
    of a ``dtype`` array; all of a shard are equally long.  Returns one row per shard.
    """
    last = vectors.agg(F.max("branch")).first()[0] or 0
    while last > 0:
        last //= branches
        vectors = add_vectors(vectors, dtype, branches)
    return vectors.select("shard", "counts")
