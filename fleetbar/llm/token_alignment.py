"""Align the tokens of two tokenizers over a corpus, and count which ids stand for the same bytes.

Both tokenizers split every text into tokens that cover the same bytes.  Two
tokens are linked where their byte ranges overlap.  A first pass over the
documents finds all pairs of linked ids.  A sharded minimal perfect hash numbers
the distinct pairs, so each pair's count is one place in a dense vector; partial
vectors are summed in a tree.  A second pass aligns the documents again and
looks the counts up, beside the pairs themselves, which rule out strangers.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbar.llm import perfect_hash
from fleetbar.llm.byte_bpe import ByteBpe
from fleetbar.llm.common import cut_lineage, slices, sum_vectors, sums_per_row, text_bytes

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: Distinct pairs that a task holds before it hands on their counts.
HELD_PAIRS = 1 << 21
#: Bytes of text given to a tokenizer at once.
_CALL_BYTES = 1 << 16


class Pair:
    """Two tokenizers that share no state with a text's other words."""

    def __init__(self, byte_level: str, pieces: bytes):
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self._own = len(self._b.encode("."))
        # Byte-level tokens write the printable bytes as themselves and the others from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        # The ids of this vocabulary are also its merge ranks; special tokens stay out, so their strings are ordinary text.
        stored = json.loads(byte_level)
        special = {token["content"] for token in stored["added_tokens"]}
        vocabulary = {bytes(byte[c] for c in name): i for name, i in stored["model"]["vocab"].items() if name not in special}
        self._a = ByteBpe(vocabulary)
        self._bytes_a = {i: name for name, i in vocabulary.items()}
        self._bytes_b = [bytes([int(name[3:5], 16)]) if self._b.is_byte(i) else name.replace("▁", " ").encode()
                         for i, name in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))]
        self._sizes = [np.zeros(max(vocabulary.values()) + 1, np.int64), np.array(list(map(len, self._bytes_b)))]
        self._sizes[0][list(self._bytes_a)] = list(map(len, self._bytes_a.values()))

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``words`` end to end; each starts with a space, and no token can span two of them."""
        text = "".join(words)
        a = np.array(self._a.encode(text), np.int64)
        # The library puts a space before each text; a word of our own takes it.
        return a, np.array(self._b.encode("." + text)[self._own:], np.int64)

    def ends(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each token ends, in bytes."""
        return np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b])

    def spell(self, a: np.ndarray, b: np.ndarray) -> tuple[bytes, bytes]:
        """The bytes that the ids stand for."""
        return b"".join(map(self._bytes_a.__getitem__, a.tolist())), b"".join(map(self._bytes_b.__getitem__, b.tolist()))


@functools.lru_cache(maxsize=1)
def _load(byte_level: str, pieces: bytes) -> Pair:
    return Pair(byte_level, pieces)


def words_with_space(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Each text with a space before it, cut before every space that follows a visible character.

    No token of either tokenizer spans such a place.  After some characters beyond
    ASCII, among them all white space, the text is left uncut, which changes nothing.
    Empty texts have no words.
    """
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    raw, offsets = text_bytes(texts)
    last, second, third = (np.concatenate([np.zeros(k, np.uint8), raw])[:len(raw)] for k in (1, 2, 3))
    visible = (last > 32) & (last != 127)
    # U+0085 and U+00A0 start with C2; all later white space with E1 9A, E2 80, E2 81 or E3 80.
    visible &= (last < 128) | ((second != 0xC2) & ~((third >= 0xE1) & (third <= 0xE3) & np.isin(second, (0x80, 0x81, 0x9A))))
    starts = (raw == 32) & visible
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    at = np.flatnonzero(starts)
    flat = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(np.append(at, len(raw)).astype(np.int32)), pa.py_buffer(raw)])
    return flat.dictionary_encode(), np.searchsorted(at, offsets)


class Aligned:
    """The tokens and links of a run of distinct words, end to end, with each word's offsets."""

    def __init__(self, pair: Pair, words: pa.Array):
        texts = words.to_pylist()
        sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        bounds, done = np.concatenate([[0], np.cumsum(sizes)]), 0
        # White space at a word's end would run into the next one.
        apart = np.array([t[-1:].isspace() or t[-1:] < "!" for t in texts], bool)
        while done < len(texts):
            stop = max(int(np.searchsorted(bounds, bounds[done] + _CALL_BYTES, side="right")) - 1, done + 1)
            blanks = np.flatnonzero(apart[done:stop])
            stop = done + int(blanks[0]) + 1 if len(blanks) else stop
            found.append(pair.encode(texts[done:stop]))
            done = stop
        self.a, self.b = (np.concatenate([np.zeros(0, np.int64), *(x[i] for x in found)]) for i in (0, 1))
        ends_a, ends_b = pair.ends(self.a, self.b)
        self.valid = np.ones(len(texts), bool)
        spelt = b"".join(t.encode() for t in texts)
        if any(x != spelt for x in pair.spell(self.a, self.b)):
            self._by_word(pair, texts)
            ends_a, ends_b = pair.ends(self.a, self.b)
            sizes = np.where(self.valid, sizes, 0)
        ends = np.cumsum(sizes)
        merged = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        again = merged[1:] == merged[:-1]
        both, every = merged[1:][again], merged[np.append(~again, True)[:len(merged)]]
        # Between two neighbouring ends lies one token of each tokenizer.
        self.of_a, self.of_b = np.searchsorted(ends_a, every), np.searchsorted(ends_b, every)
        self.n_a, self.n_b, self.n_groups, self.n_links = (
            np.diff(np.searchsorted(x, np.append(0, ends), side="right")) for x in (ends_a, ends_b, both, every))
        self.groups = [np.append(0, np.searchsorted(x, both, side="right")) for x in (ends_a, ends_b)]

    def _by_word(self, pair: Pair, texts: list[str]) -> None:
        """Leave out the words whose tokens spell something else."""
        found = []
        for i, text in enumerate(texts):
            a, b = pair.encode([text])
            self.valid[i] = all(x == text.encode() for x in pair.spell(a, b))
            if self.valid[i]:
                found.append((a, b))
        self.a, self.b = (np.concatenate([np.zeros(0, np.int64), *(x[i] for x in found)]) for i in (0, 1))

    def pairs(self) -> np.ndarray:
        """The linked ids of every link."""
        return self.a[self.of_a] << 32 | self.b[self.of_b]

    def written(self) -> pa.Array:
        """Each word's groups as text: ``a1,a2|b1;a3|b2``."""
        sides = (pc.binary_join(pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pc.cast(pa.array(ids), pa.string())), ",")
                 for at, ids in zip(self.groups, (self.a, self.b)))
        groups = pc.binary_join_element_wise(*sides, "|")
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(self.n_groups)).astype(np.int32)), groups), ";")


def _align(pair: Pair, texts: pa.Array) -> tuple[Aligned, np.ndarray, np.ndarray]:
    """The distinct words of a run of texts, aligned; the words of each text that can be aligned; their offsets."""
    coded, bounds = words_with_space(texts)
    aligned, codes = Aligned(pair, coded.dictionary), coded.indices.to_numpy(zero_copy_only=False)
    if not aligned.valid.all():
        good = sums_per_row((~aligned.valid[codes]).astype(np.int64), bounds) == 0
        codes = codes[np.repeat(good, np.diff(bounds))]
        bounds = np.append(0, np.cumsum(np.where(good, np.diff(bounds), 0)))
    return aligned, codes, bounds


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _count_links(shared):
    """Distinct pairs of linked ids with their counts, a few times per task at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _load(*shared.value)
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _, texts in slices(batches):
            aligned, codes, _ = _align(pair, texts)
            uses = np.bincount(codes, minlength=len(aligned.valid))
            keys, counts = _summed(np.append(keys, aligned.pairs()), np.append(counts, np.repeat(uses, aligned.n_links)))
            if len(keys) > HELD_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["pair", "n"])
                keys, counts = keys[:0], counts[:0]
        used = counts > 0
        yield pa.RecordBatch.from_arrays([pa.array(keys[used]), pa.array(counts[used])], names=["pair", "n"])
    return run


def _dense(table: pa.Table) -> pa.Table:
    """One partial count vector from a shard's keys and some of its counted pairs."""
    held = table.filter(pc.is_valid(table["words"]))
    slots = perfect_hash.Slots([tuple(np.frombuffer(held[c][0].as_py(), t) for c, t in (("words", np.uint64), ("sizes", np.int64)))])
    rows = table.filter(pc.is_valid(table["pair"]))
    keys = rows["pair"].to_numpy()
    at = slots.find(np.zeros(len(keys), np.int64), keys.view(np.uint64), keys.view(np.uint64))
    sums = np.zeros(len(held["more"][0].as_py()) // 8, np.int64)
    np.add.at(sums, at, rows["n"].to_numpy())
    return pa.table({"shard": held["shard"][:1], "branch": held["branch"][:1], "counts": pa.array([sums.tobytes()], pa.binary())})


def _mark_highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which pairs have the highest count of their second id; all pairs of that id are in one shard."""
    for batch in batches:
        best = []
        for pairs, counts in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist()):
            second, counts = np.frombuffer(pairs, np.int64) & 0xFFFFFFFF, np.frombuffer(counts, np.int64)
            top = np.zeros(int(second.max(initial=0)) + 1, np.int64)
            np.maximum.at(top, second, counts)
            best.append((counts == top[second]).tobytes())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.binary())], names=["shard", "words", "sizes", "more", "counts", "best"])


def count_pairs(docs: DataFrame, shared) -> tuple[DataFrame, int]:
    """Corpus-wide counts of all linked pairs, as shards of a perfect hash, and how many shards there are."""
    counted = cut_lineage(docs.mapInArrow(_count_links(shared), "pair long, n long"))
    distinct = cut_lineage(counted.select("pair").distinct())
    n = perfect_hash.shards_of(distinct.count())
    shard = (F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)) % n).alias("shard")
    shards = perfect_hash.build_shards(distinct.select(shard, F.col("pair").alias("key"), F.col("pair").alias("more")))

    # No task sees more counted pairs of a shard than a few times its keys.
    branches = perfect_hash.shards_of(counted.count() // n)
    rows = counted.select(shard, F.pmod(F.hash("pair", "n"), F.lit(branches)).cast("long").alias("branch"), "pair", "n")
    every = shards.withColumn("branch", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(branches - 1).cast("long"))))
    vectors = cut_lineage(rows.unionByName(every, allowMissingColumns=True).groupBy("shard", "branch").applyInArrow(_dense, "shard long, branch long, counts binary"))
    vectors = sum_vectors(vectors, "i8")
    return cut_lineage(shards.join(vectors, "shard").select("shard", "words", "sizes", "more", "counts")
                       .mapInArrow(_mark_highest, "shard long, words binary, sizes binary, more binary, counts binary, best binary")), n


def _look_up(shared, counts, n: int, whole: bool):
    """Align each text again and sum the counts of its links; ``whole`` adds all that needs no counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, part = _load(*shared.value), counts.value
        for rows, texts in slices(batches):
            aligned, codes, bounds = _align(pair, texts)
            keys = aligned.pairs()
            at = part.find((keys & 0xFFFFFFFF) % n, keys.view(np.uint64), keys.view(np.uint64))
            known = at >= 0
            known[known] = part.arrays["more"][at[known]] == keys[known]
            links = np.append(0, np.cumsum(aligned.n_links))
            per_word = []
            for name in ("counts", "best"):
                values = np.zeros(len(keys), np.int64)
                values[known] = part.arrays[name][at[known]]
                per_word.append(np.diff(np.append(0, np.cumsum(values))[links]))
            columns = [sums_per_row(x[codes], bounds) for x in (aligned.n_a, aligned.n_b, aligned.n_groups, aligned.n_links, per_word[1], per_word[0])]
            groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), aligned.written().take(pa.array(codes))), ";") \
                if whole else pa.nulls(len(texts), pa.string())
            yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, columns), groups],
                                             names=["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])
    return run


def align_tokens(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Align a byte-level tokenizer (A) with a sentence-piece one (B) on every whole text.

    A space is put before each text.  Returns one row per input row: ``id_col``;
    ``n_a`` and ``n_b`` (tokens); ``n_groups`` and ``groups`` (the shortest runs
    of tokens that cover the same bytes, as ``a1,a2|b1;a3|b2``); ``n_links``
    (pairs of tokens that share bytes); ``n_best`` (links of a B id with the A id
    that it is linked with most often in the corpus, ties included); and
    ``count_sum`` (corpus-wide counts of the linked ids, summed over the links).

    A null or empty text has no tokens, and neither has one that a tokenizer
    can't give back byte for byte: zeros and an empty ``groups``.  Repeated rows
    count each; a null id is kept; other columns are ignored.  The files default
    to two public vocabularies in the folder that TOKENIZER_DIR names; they are
    read where the job is built and sent along (a few MB).
    """
    spark = docs.sparkSession
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_file or os.path.join(folder, BYTE_FILE), encoding="utf-8") as a, open(piece_file or os.path.join(folder, PIECE_FILE), "rb") as b:
        shared = spark.sparkContext.broadcast((a.read(), b.read()))
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    shards, n = count_pairs(texts, shared)
    groups = perfect_hash.parts(shards)
    if len(groups) > 1:
        # Each pass adds the counts of some shards to the same rows.
        texts = cut_lineage(texts.withColumn("row", F.monotonically_increasing_id()))
        ids = texts.select("row", F.col("id").alias(id_col))
        texts = texts.select("row", "text")
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    schema = ", ".join([f"id {texts.schema[0].dataType.simpleString()}", *(f"{c} long" for c in columns), "groups string"])
    passes = []
    for i, group in enumerate(groups):
        counts = spark.sparkContext.broadcast(perfect_hash.Part(shards, group, {"more": "i8", "counts": "i8", "best": "?"}))
        passes.append(texts.mapInArrow(_look_up(shared, counts, n, i == 0), schema))
    if len(groups) == 1:
        return passes[0].withColumnRenamed("id", id_col)
    found = cut_lineage(passes[0])
    for other in passes[1:]:
        found = cut_lineage(found.join(other.select("id", *(F.col(c).alias(f"more_{c}") for c in columns[4:])), "id")
                            .select("id", *columns[:4], *((F.col(c) + F.col(f"more_{c}")).alias(c) for c in columns[4:]), "groups"))
    return ids.join(found, ids["row"] == found["id"]).select(id_col, *columns, "groups")
