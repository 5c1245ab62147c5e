"""Drop lines that other documents hold too, by probing a perfect hash of all repeated lines.

The distinct lines of the corpus are counted by their 128-bit hashes.  A sharded
minimal perfect hash then gives every line that several documents share a place
in three compact arrays: a fingerprint, the number of documents, and the
document that keeps it.  Documents look their lines up there; no line is joined.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbar.llm import perfect_hash
from fleetbar.llm.common import cut_lineage, from_bytes, slices, text_bytes
from fleetbar.session import work_root

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines of a run of texts, and each text's offsets in them."""
    split = pc.split_pattern(texts, "\n")
    bounds = np.asarray(split.offsets, dtype=np.int64)
    return split.flatten(), bounds - bounds[0]


def _hashed(lines: pa.Array, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the lines that are long enough, the distinct keys' hashes, and which of them each line has."""
    keys = pc.ascii_trim(lines, characters=" \t\n\v\f\r")
    long = pc.greater_equal(pc.utf8_length(keys), least).to_numpy(zero_copy_only=False)
    raw, offsets = text_bytes(keys.filter(pa.array(long)))
    coded = from_bytes(_LOWER[raw], offsets).dictionary_encode()
    digests = b"".join(map(xxhash.xxh3_128_digest, coded.dictionary.to_pylist()))
    return np.flatnonzero(long), np.frombuffer(digests, np.uint64).reshape(-1, 2), coded.indices.to_numpy(zero_copy_only=False)


def _count(least: int):
    """For each distinct line of a run of documents: how many hold it, and the smallest and largest id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            lines, bounds = _lines(texts)
            at, hashes, codes = _hashed(lines, least)
            owner = np.searchsorted(bounds, at, side="right") - 1
            held = np.unique(codes.astype(np.int64) * len(texts) + owner)
            code, ids = held // len(texts), rows.column(0).to_numpy()[held % len(texts)]
            first = np.searchsorted(code, np.arange(len(hashes)))
            if len(held):
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, hashes.view(np.int64).T), pa.array(np.minimum.reduceat(ids, first)), pa.array(np.maximum.reduceat(ids, first)),
                     pa.array(np.diff(np.append(first, len(held))))], names=["key", "more", "low", "high", "n"])
    return run


def _index(texts: DataFrame, least: int) -> tuple[DataFrame, int]:
    """The lines that several ids hold, as shards of a perfect hash, and how many shards there are."""
    held = (texts.mapInArrow(_count(least), "key long, more long, low long, high long, n long")
            .groupBy("key", "more").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n")).filter("low < high"))
    held = cut_lineage(held)
    shards = perfect_hash.shards_of(held.count())
    return perfect_hash.build_shards(held.select(F.pmod("key", F.lit(shards)).alias("shard"), "key", "more", F.col("low").alias("keeper"),
                                                 F.least("n", F.lit(2**31 - 1)).cast("int").alias("documents"))), shards


class _Repeats:
    """Looks up which lines must go from a document."""

    def __init__(self, part: perfect_hash.Part, shards: int, documents: int):
        self._part, self._shards, self._documents = part, shards, documents

    def __call__(self, hashes: np.ndarray, codes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """True for each line (a row of ``hashes`` by ``codes``) that ``ids`` must give up."""
        key, more = hashes.T
        at = self._part.find(key.view(np.int64) % self._shards, key, more)
        arrays = self._part.arrays
        known = at >= 0
        known[known] = (arrays["more"][at[known]] == more[known]) & (arrays["documents"][at[known]] >= self._documents)
        keeper = np.full(len(hashes), -2**63)
        keeper[known] = arrays["keeper"][at[known]]
        return known[codes] & (keeper[codes] != ids)


def _drop(least: int, gone: Callable[[np.ndarray, np.ndarray, np.ndarray, pa.RecordBatch], np.ndarray]):
    """Rebuild each text from the lines that stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            lines, bounds = _lines(texts)
            at, hashes, codes = _hashed(lines, least)
            row = np.searchsorted(bounds, at, side="right") - 1
            out = np.zeros(len(lines), bool)
            out[at] = gone(hashes, codes, row, rows)
            before = np.concatenate([[0], np.cumsum(out)])
            dropped = np.diff(before[bounds])
            stay = pa.ListArray.from_arrays(pa.array((bounds - before[bounds]).astype(np.int32)), lines.filter(pa.array(~out)))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.diff(bounds)), pa.array(dropped), pc.binary_join(stay, "\n")],
                                             names=["id", "n_lines", "n_dropped", "text"])
    return run


def _gone_by_id(texts: DataFrame, shards: DataFrame, n: int, groups: list[list[int]], least: int, documents: int) -> DataFrame:
    """The hashes of the lines that each id gives up, where no worker can hold all shards.

    The hashes of all lines are written once, apart for each group of shards, and
    each is read again with its group in memory.
    """
    group_of = np.zeros(n, np.int32)
    for i, group in enumerate(groups):
        group_of[group] = i
    folder = f"{work_root(texts.sparkSession)}/lines-{uuid.uuid4().hex}"

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            lines, bounds = _lines(texts)
            at, hashes, codes = _hashed(lines, least)
            ids = rows.column(0).to_numpy()[np.searchsorted(bounds, at, side="right") - 1]
            key, more = hashes[codes].view(np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(key), pa.array(more), pa.array(group_of[key % n])], names=["id", "key", "more", "part"])

    def looked_up(gone: _Repeats):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashes = np.stack([batch.column(i).to_numpy().view(np.uint64) for i in (1, 2)], axis=1)
                yield batch.filter(pa.array(gone(hashes, np.arange(len(hashes)), batch.column(0).to_numpy())))
        return run

    texts.mapInArrow(hashed, "id long, key long, more long, part int").write.partitionBy("part").parquet(f"{folder}/all")
    for i, group in enumerate(groups):
        gone = _Repeats(_part(shards, group), n, documents)
        (texts.sparkSession.read.parquet(f"{folder}/all").filter(F.col("part") == i).select("id", "key", "more")
         .mapInArrow(looked_up(gone), "id long, key long, more long").write.mode("append").parquet(f"{folder}/gone"))
    return texts.sparkSession.read.parquet(f"{folder}/gone").groupBy("id").agg(F.collect_set("more").alias("gone"))


def _part(shards: DataFrame, group: list[int]) -> perfect_hash.Part:
    return perfect_hash.Part(shards, group, {"more": "u8", "keeper": "i8", "documents": "i4"})


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Leave each repeated line only in the document with the smallest id that holds it.

    Lines end at a line feed.  They are the same if they differ only in ASCII
    white space at their ends and in the case of A-Z.  Lines of fewer than
    ``min_chars`` characters, and those in fewer than ``min_documents``
    documents, stay everywhere.  A document keeps all its own repeats of a line.

    Returns one row per input row: ``id_col``, ``n_lines`` (before dropping),
    ``n_dropped`` and ``text`` (the other lines, joined by line feeds).  A null
    or empty text is one empty line.  Ids are whole numbers; rows that share one
    count as one document.  A row with a null id stays whole and counts for no
    other.  Other columns are ignored.
    """
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    known = texts.filter("id is not null")
    shards, n = _index(known, min_chars)
    groups = perfect_hash.parts(shards)
    schema = "id long, n_lines long, n_dropped long, text string"
    if len(groups) == 1:
        shared = docs.sparkSession.sparkContext.broadcast(_Repeats(_part(shards, groups[0]), n, min_documents))

        def gone(hashes, codes, row, rows):
            ids = rows.column(0)
            return shared.value(hashes, codes, pc.fill_null(ids, 0).to_numpy()[row]) & ids.is_valid().to_numpy(zero_copy_only=False)[row]

        cleaned = texts.mapInArrow(_drop(min_chars, gone), schema)
    else:
        def gone(hashes, codes, row, rows):
            listed = rows.column(2)
            owner = np.repeat(np.arange(len(rows)), pc.fill_null(pc.list_value_length(listed), 0).to_numpy())
            pairs = set(zip(owner.tolist(), listed.flatten().to_pylist()))
            return np.fromiter((pair in pairs for pair in zip(row.tolist(), hashes[codes, 1].view(np.int64).tolist())), bool, len(row))

        cleaned = texts.join(_gone_by_id(known, shards, n, groups, min_chars, min_documents), "id", "left").mapInArrow(_drop(min_chars, gone), schema)
    return cleaned.withColumnRenamed("id", id_col)
