"""Near-duplicate texts with a MinHash LSH forest and exact joins for what it leaves.

Every text gets one MinHash signature.  The forest sorts the signatures in
several orders; in each, a text's neighbours share the longest prefix with it,
so the depth of the comparison adapts to how crowded a region is.  Neighbours
whose signatures are alike enough are confirmed on their full shingle sets.

In a crowded region, a text's links may lie beyond its neighbours.  Texts that
chains of neighbours connect form a region; one whose texts aren't all linked
yet is compared as a whole, in tiles of bounded size that let only links out.
A prefix filter finds what links different regions: two sets that overlap
enough share some of their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetbar.llm.common import (add_vectors, cut_lineage, from_bytes, hash_filter, hashes, may_be_in, release_shuffles, slices, small_side,
                                 sum_vectors, sums_per_row, text_bytes, words_of)
from fleetbar.llm.components import connected_components, roots

#: Signature values of one byte each; their share that agrees is off by 0.03 on a similarity of 0.85.
VALUES = 128
#: Sorted orders; each starts with values of its own.
TREES = 8
#: Neighbours compared on either side, in each order.
REACH = 6
#: Signatures may be less alike than the threshold by this much (four standard errors).
SLACK = 0.13
#: Texts and shingles in one part of a region; a tile compares two parts.
PART_TEXTS, PART_SHINGLES = 1024, 500_000
#: Shingles counted at once in a tile.
COLUMNS = 4096
#: Rare shingles that two linked texts must share; each text is listed under so many more.
SHARED = 16
#: Bins that count the shingles of all texts, and the parts they are added up in.  The
#: counts only set the order of the shingles: any order finds the same links.
BINS, BIN_PARTS = 1 << 22, 16
#: Text whose words stand in a worker's memory at once.
SLICE_BYTES = 1 << 20
#: 64-bit words of the bitmap that stands for a set where rare shingles meet.
BITMAP_WORDS = 4

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ORDER = np.random.default_rng(7).permuted(np.tile(np.arange(VALUES), (VALUES, 1)), axis=1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """Each text's distinct ``k``-word shingles as sorted 64-bit hashes.

    A-Z are lower-cased and words are split at ASCII white space.  A text with
    fewer words has its whole sequence as one shingle, one without words none.
    """
    raw, offsets = text_bytes(texts)
    words, codes, bounds = words_of(from_bytes(_LOWER[raw], offsets))
    word = (hashes(words) if words else np.zeros(1, np.uint64))[codes]
    step = np.uint64(0x9E3779B97F4A7C15)
    rolled = np.zeros(max(len(word) - k + 1, 0), np.uint64)
    for j in range(k):
        rolled = rolled * step + word[j:j + len(rolled)]
    rolled = _mix(rolled)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= k:
            yield np.unique(rolled[a:b - k + 1])
        elif b > a:
            whole = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for w in word[a:b]:
                    whole = whole * step + w
                yield _mix(np.array([whole]))
        else:
            yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One-permutation MinHash: the hash range has ``VALUES`` bins, each gives its smallest hash.

    An empty bin takes the value of another, the same one for every text with
    the same bins filled.
    """
    edges = np.arange(VALUES, dtype=np.uint64) << np.uint64(57)
    first = np.searchsorted(shingles, edges)
    filled = np.append(first[1:], len(shingles)) > first
    values = shingles[np.minimum(first, len(shingles) - 1)]
    values = (values >> np.uint64(20) & np.uint64(0xFF)).astype(np.uint8)
    if not filled.all():
        empty = np.flatnonzero(~filled)
        values[empty] = values[_ORDER[empty, filled[_ORDER[empty]].argmax(axis=1)]]
    return values


def _print(shingles: np.ndarray) -> bytes | None:
    """128 bits that equal sets have in common; none for an empty set."""
    if len(shingles):
        return np.array([_mix(shingles).sum(), np.bitwise_xor.reduce(_mix(shingles + np.uint64(len(shingles))))]).tobytes()


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit per range of hashes: whether the set holds an odd number of them.

    A shingle that only one of two sets holds changes one bit, so bitmaps never
    differ in more bits than the sets differ in shingles.
    """
    shift = np.uint64(64 - (64 * BITMAP_WORDS - 1).bit_length())
    odd = np.bincount((shingles >> shift).astype(np.int64), minlength=64 * BITMAP_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sign(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, max_bytes=SLICE_BYTES):
            sizes, prints, signs = [], [], []
            for s in shingle_sets(texts, k):
                sizes.append(len(s))
                prints.append(_print(s))
                signs.append(signature(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                                              pa.array(signs, pa.binary())], names=["id", "n_shingles", "print", "sign"])
    return run


def _neighbours(threshold: float):
    """Pairs of near rows in one sorted part of one order; ``step`` 1 marks direct neighbours."""
    least = int((threshold - SLACK) * VALUES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, signs, trees = np.zeros(0, np.int64), np.zeros((0, VALUES), np.uint8), np.zeros(0, np.int64)
        for batch in batches:
            fresh = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, VALUES)
            carried = len(ids)
            ids = np.concatenate([ids, batch.column(1).to_numpy()])
            trees = np.concatenate([trees, batch.column(0).to_numpy()])
            signs = np.concatenate([signs, fresh])
            for step in range(1, REACH + 1):
                low = max(carried - step, 0)
                if len(ids) - step <= low:
                    continue
                a, b = slice(low, len(ids) - step), slice(low + step, len(ids))
                near = ((signs[a] == signs[b]).sum(axis=1) >= least) & (trees[a] == trees[b]) & (ids[a] != ids[b])
                x, y = ids[a][near], ids[b][near]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y)),
                                                  pa.array(np.where(trees[a][near] < 2, step, REACH))], names=["a", "b", "step"])
            ids, signs, trees = ids[-REACH:], signs[-REACH:], trees[-REACH:]
    return run


def _candidates(signed: DataFrame, threshold: float) -> DataFrame:
    """Neighbours in any order, with the smallest distance at which they stood."""
    wide = VALUES // TREES
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    key = F.expr(f"concat(substring(sign, tree * {wide} + 1, {wide}), substring(sign, (tree + 3) % {TREES} * {wide} + 1, {wide}))")
    rows = signed.select(trees, "id", "sign").withColumn("key", key)
    # Each part is a range of one order.  Two near rows may be cut apart at its end;
    # the other orders still hold them together.
    ordered = rows.repartitionByRange("tree", "key", "id").sortWithinPartitions("tree", "key", "id")
    return ordered.select(F.col("tree").cast("long").alias("tree"), "id", "sign").mapInArrow(_neighbours(threshold), "a long, b long, step long") \
        .groupBy("a", "b").agg(F.min("step").alias("step"))


def _once(found: DataFrame, single: DataFrame) -> DataFrame:
    """One row per fingerprint; only rows that share an id can repeat one, so others aren't shuffled."""
    return found if single.filter("shared").isEmpty() else found.dropDuplicates(["print"])


def _sets(texts: DataFrame, single: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """The full shingle sets of all texts in ``pairs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in slices(batches, max_bytes=SLICE_BYTES):
            sets = list(shingle_sets(part, k))
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(map(_print, sets), pa.binary()), pa.ListArray.from_arrays(
                pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))], names=["print", "shingles"])

    wanted = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct())
    wanted = cut_lineage(single.join(small_side(wanted), "key", "left_semi").select("key", "id", "print"))
    found = texts.join(small_side(wanted.select("id").distinct()), "id", "left_semi").mapInArrow(run, "print binary, shingles array<long>")
    return cut_lineage(_once(found, single).join(small_side(wanted.select("print", "key")), "print").select("key", "shingles"))


def _confirm(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose sets overlap by at least ``threshold``, in whole percent."""
    percent = round(threshold * 100)
    a, b = (sets.select(F.col("key").alias(side), F.col("shingles").alias(f"of_{side}")) for side in "ab")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(a, "a").join(b, "b").filter(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def crowding(texts: DataFrame, k: int) -> np.ndarray:
    """How many shingles of all texts fall into each bin; a shingle's bin is given by its last bits.

    A shingle that many texts hold makes its bin stand out, however large the
    corpus is.  The bins' number is fixed, so they fit in every worker.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS, np.uint32)
        for _, part in slices(batches, max_bytes=SLICE_BYTES):
            np.add.at(total, (np.concatenate(list(shingle_sets(part, k))) & np.uint64(BINS - 1)).astype(np.int64), np.uint32(1))
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(BIN_PARTS)), pa.array([TaskContext.get().partitionId()] * BIN_PARTS, pa.int64()),
                                              pa.array([x.tobytes() for x in np.split(total, BIN_PARTS)], pa.binary())], names=["shard", "branch", "counts"])

    found = sum_vectors(add_vectors(texts.select("text").mapInArrow(run, "shard long, branch long, counts binary"), "u4"), "u4")
    parts = sorted((r["shard"], r["counts"]) for r in found.collect())
    return np.frombuffer(b"".join(counts for _, counts in parts), np.uint32) if parts else np.zeros(BINS, np.uint32)


def _rarest(texts: DataFrame, single: DataFrame, k: int, percent: int) -> DataFrame:
    """Each text's rarest shingles: as many as it can lack in a linked text, and ``SHARED`` more.

    ``n`` is the size of the whole set, ``bits`` its bitmap.
    """
    crowded = texts.sparkSession.sparkContext.broadcast(crowding(texts, k))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = crowded.value
        for rows, part in slices(batches, max_bytes=SLICE_BYTES):
            prints, sizes, rare, bits = [], [], [], []
            for s in shingle_sets(part, k):
                n = counts[(s & np.uint64(BINS - 1)).astype(np.int64)]
                prints.append(_print(s))
                sizes.append(len(s))
                rare.append(s[np.argsort(n, kind="stable")[:len(s) + (-percent * len(s) // 100) + SHARED]].view(np.int64))
                bits.append(parity_bitmap(s))
            ends = np.concatenate([[0], np.cumsum([len(r) for r in rare])]).astype(np.int32)
            maps = pa.ListArray.from_arrays(pa.array(np.arange(len(bits) + 1, dtype=np.int32) * BITMAP_WORDS), pa.array(np.concatenate(bits)))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(prints, pa.binary()), pa.array(sizes, pa.int64()),
                                              pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rare))), maps],
                                             names=["id", "print", "n", "rare", "bits"])

    found = texts.filter("id is not null").mapInArrow(run, "id long, print binary, n long, rare array<long>, bits array<long>")
    return _once(found.join(small_side(single.select("id", "print", "key")), ["id", "print"]), single).select("key", "n", "rare", "bits")


def _shared_enough(lists: DataFrame, spread: DataFrame, percent: int) -> DataFrame:
    """One row per text and rare shingle that another region may hold too.

    Linked texts share ``SHARED`` of their rare shingles, or most of a small set.
    So a text with fewer such shingles has no link to another region.
    """
    held = lists.sparkSession.sparkContext.broadcast(hash_filter(spread))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            n, rare = rows.column(2).to_numpy(), rows.column(3)
            sizes = pc.list_value_length(rare).to_numpy(zero_copy_only=False).astype(np.int64)
            ends, shingles = np.concatenate([[0], np.cumsum(sizes)]), rare.flatten().to_numpy()
            found = may_be_in(held.value, shingles.view(np.uint64))
            enough = sums_per_row(found.astype(np.int64), ends) >= np.minimum(SHARED, -(-percent * n // 100))
            row = np.repeat(np.arange(len(n)), sizes)
            kept = found & enough[row]
            at = (np.arange(len(row)) - ends[row])[kept]
            yield pa.RecordBatch.from_arrays([pa.array(shingles[kept]), pa.array(at), *(rows.column(i).take(pa.array(row[kept])) for i in (0, 1))],
                                             names=["shingle", "at", "key", "region"])

    return lists.select("key", "region", "n", "rare").mapInArrow(run, "shingle long, at long, key long, region long")


def _labelled(rows: DataFrame, groups: DataFrame, name: str) -> DataFrame:
    """``rows`` with the component that each ``key`` is in, as column ``name``."""
    return rows.join(small_side(groups.select(F.col("node").alias("key"), "component")), "key", "left").withColumn(name, F.coalesce("component", "key")).drop("component")


def _link_tile(percent: int):
    """Compare all texts of a tile; returns a star for each group of linked ones."""
    def run(tile: pa.Table) -> pa.Table:
        keys, sets = tile["key"].to_numpy(), tile["shingles"].combine_chunks()
        sizes = pc.list_value_length(sets).to_numpy(zero_copy_only=False).astype(np.int64)
        _, column, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        # Shingles of one text alone add nothing to an overlap.
        held = times[column] > 1
        row, column = np.repeat(np.arange(len(keys)), sizes)[held], (np.cumsum(times > 1) - 1)[column[held]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        both = np.zeros((len(keys), len(keys)), np.float32)
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            a, b = np.searchsorted(column, [first, first + COLUMNS])
            holds = np.zeros((len(keys), min(COLUMNS, int(column[-1]) + 1 - first)), np.float32)
            holds[row[a:b], column[a:b] - first] = 1
            both += holds @ holds.T
        both = both.astype(np.int64)
        root = roots(*np.nonzero(100 * both >= percent * (sizes[:, None] + sizes - both)), len(keys))
        leaf = root != np.arange(len(keys))
        return pa.table({"a": keys[leaf], "b": keys[root[leaf]]})
    return run


def _links_in_regions(sets: DataFrame, regions: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links that connect all linked texts of each region that is not one group yet."""
    rows = cut_lineage(_labelled(_labelled(sets.select("key", F.size("shingles").alias("n")), regions, "region"), groups, "group"))
    parts = F.ceil(F.greatest(F.count("*") / PART_TEXTS, F.sum("n") / PART_SHINGLES)).cast("int")
    open_ones = cut_lineage(rows.groupBy("region").agg(parts.alias("parts"), F.min("group").alias("low"), F.max("group").alias("high"))
                            .filter("low <> high").select("region", "parts"))
    placed = cut_lineage(rows.join(small_side(open_ones), "region").select("key", "region", "parts", F.expr("int(pmod(xxhash64(key), parts))").alias("part")))
    tiles = sets.join(small_side(placed), "key").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return (tiles.select("region", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "key", "shingles")
            .groupBy("region", "i", "j").applyInArrow(_link_tile(percent), "a long, b long"))


def _may_link(percent: int) -> F.Column:
    """Whether the sizes and bitmaps of two sets, ``a`` and ``b``, allow a link."""
    least = F.ceil((F.col("n_a") + F.col("n_b")) * percent / (100 + percent))
    differ = sum(F.bit_count(F.col(f"bits{i}_a").bitwiseXOR(F.col(f"bits{i}_b"))) for i in range(BITMAP_WORDS))
    return (F.least("n_a", "n_b") >= least) & (differ <= F.col("n_a") + F.col("n_b") - 2 * least)


def _alike(found: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts whose rare shingles allow a link, from one row per pair and shingle.

    Linked texts share at least ``least`` shingles.  What their lists don't show
    lies behind the end of one of them.  Up to the last shingle that both list,
    neither may hold more shingles of its own than a linked text can.
    """
    least = F.ceil((F.col("n_a") + F.col("n_b")) * percent / (100 + percent))
    unlisted = [F.greatest(F.ceil(F.col(n) * percent / 100) - SHARED, F.lit(0)) for n in ("n_a", "n_b")]
    return (found.groupBy("a", "b", "n_a", "n_b")
            .agg(F.count("*").alias("shared"), F.max("at_a").alias("at_a"), F.max("at_b").alias("at_b"))
            .filter((F.col("shared") >= least - F.greatest(*unlisted)) & (F.col("at_a") < F.col("n_a") - least + F.col("shared"))
                    & (F.col("at_b") < F.col("n_b") - least + F.col("shared"))).select("a", "b"))


def _links_between_regions(texts: DataFrame, single: DataFrame, regions: DataFrame, k: int, threshold: float) -> DataFrame:
    """All links between texts of different regions."""
    percent = round(threshold * 100)
    lists = cut_lineage(_labelled(_rarest(texts, single, k, percent), regions, "region"))
    spread = cut_lineage(lists.select(F.explode("rare").alias("shingle"), "region").groupBy("shingle")
                         .agg(F.min("region").alias("low"), F.max("region").alias("high")).filter("low <> high").select("shingle"))
    facts = ["n", *(f"bits{i}" for i in range(BITMAP_WORDS))]
    of_text = lists.select("key", "n", *(F.col("bits")[i].alias(f"bits{i}") for i in range(BITMAP_WORDS)))
    # Most texts end here, so only the others carry what is known of them.
    listed = cut_lineage(cut_lineage(_shared_enough(lists, spread, percent)).join(small_side(spread), "shingle").join(of_text, "key"))
    release_shuffles(texts.sparkSession)

    def side(rows: DataFrame, x: str, *columns: str) -> DataFrame:
        return rows.select("shingle", F.col("region").alias(f"in_{x}"), *(F.col(c).alias(f"{c}_{x}") for c in (*facts, *columns)))

    # Regions are paired before their texts, so a large region is never joined with itself.
    # Where one text alone brings a region to a shingle, its set already decides.
    held = listed.groupBy("shingle", "region").agg(*(F.when(F.count("*") == 1, F.min(c)).alias(c) for c in facts))
    both = (side(held, "a").join(side(held, "b"), "shingle").filter((F.col("in_a") < F.col("in_b")) & F.coalesce(_may_link(percent), F.lit(True)))
            .select("shingle", "in_a", "in_b", *(f"{c}_b" for c in facts)))
    found = (both.join(side(listed, "a", "key", "at"), ["shingle", "in_a"]).filter(F.coalesce(_may_link(percent), F.lit(True)))
             .drop(*(f"{c}_b" for c in facts)).join(side(listed, "b", "key", "at"), ["shingle", "in_b"])
             .filter(_may_link(percent)).withColumnsRenamed({"key_a": "a", "key_b": "b"}))
    pairs = cut_lineage(_alike(found, percent))
    return _confirm(pairs, _sets(texts, single, pairs, k), threshold)


def group_near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Group texts that chains of near-duplicate links connect.

    Two texts are linked if their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``threshold``.  Returns one row per input row:
    ``id_col``, ``n_shingles``, ``component_id`` (the smallest id reachable, its
    own included) and ``kept`` (true for that smallest one).  Null, empty and
    blank texts have no shingles and are linked with nothing.  Ids are whole
    numbers; rows that share one count as one document, and a row with a null
    id stays alone, with a null component.

    Equal sets are merged first by fingerprint, so a large group of copies
    enters the forest once.  Direct neighbours of two orders are confirmed
    first; regions of the forest that they leave in several groups are compared
    whole.  Links between regions are found by the rare shingles of each text.
    """
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    signed = cut_lineage(texts.mapInArrow(_sign(words), T.StructType([
        T.StructField("id", T.LongType()), T.StructField("n_shingles", T.LongType()),
        T.StructField("print", T.BinaryType()), T.StructField("sign", T.BinaryType())])))
    known = signed.filter("print is not null and id is not null")
    # Equal sets have equal signatures, so copies merge before they are shuffled.
    # Each distinct set has a key of its own, since rows that share an id may differ.
    single = cut_lineage(known.groupBy("print", "sign").agg(F.min("id").alias("id")).withColumn("key", F.monotonically_increasing_id()))
    # An id that several rows share links all their texts.
    repeated = cut_lineage(known.groupBy("id").count().filter("count > 1").select("id"))
    single = cut_lineage(single.join(small_side(repeated.withColumn("shared", F.lit(True))), "id", "left"))
    pairs = cut_lineage(_candidates(single.select(F.col("key").alias("id"), "sign"), threshold))
    sets = _sets(texts, single, pairs, words)
    release_shuffles(docs.sparkSession)

    confirmed = _confirm(pairs.filter("step = 1"), sets, threshold)
    found = connected_components(confirmed)
    regions = connected_components(pairs.select("a", "b"))
    release_shuffles(docs.sparkSession)
    links = cut_lineage(_links_in_regions(sets, regions, found, round(threshold * 100)))
    release_shuffles(docs.sparkSession)
    links = links.union(_links_between_regions(texts, single, regions, words, threshold))
    found = connected_components(found.toDF("a", "b").union(links))
    ids = {side: single.select(F.col("key").alias(key), F.col("id").alias(side)) for side, key in (("a", "node"), ("b", "component"))}
    found = found.join(ids["a"], "node").join(ids["b"], "component").select("a", "b")
    shared = (known.join(small_side(repeated), "id", "left_semi").select(F.col("id").alias("a"), "print").distinct()
              .join(single.select("print", F.col("id").alias("b")), "print").select("a", "b"))
    groups = connected_components(found.union(shared))
    # Written first, so that Spark can split the join where very many copies share a fingerprint.
    labels = cut_lineage(single.join(groups, single["id"] == groups["node"], "left").select("print", F.coalesce("component", "id").alias("component")))
    return (signed.select("id", "n_shingles", "print").join(labels, "print", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
