"""Language identification with language-bitmask n-gram filters.

One bit-sliced Bloom filter holds the n-grams of all languages: every slot is a
bitmask with one bit per language, so a single look-up returns all languages
that contain an n-gram.  A text's languages are counted bit by bit, corrected
for the filter's false positives, and the highest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbar.llm.common import cut_lineage, slices, sums_per_row, text_bytes

#: Slots of the filter; 8 bytes each, so the filter always takes 16 MB.
SLOTS_LOG2 = 21
#: Text that is read at once, in bytes; the arrays made from it are many times as large.
SLICE_BYTES = 1 << 20
#: A language holds an n-gram if its share there is at least this part of the highest share.
TYPICAL = 0.25
UNDETERMINED = "und"

#: Letters are kept (A-Z as a-z), any other ASCII character becomes a space.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


def grams(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All 4-byte grams inside each text, white-space runs apart, and their offsets per text."""
    folded = _FOLD[raw]
    if len(folded) < 4:
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    wide = folded.astype(np.uint32)
    codes = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    # Grams that cross into the next text, or have two spaces side by side, don't count.
    good = ~((folded[:-3] == 32) & (folded[1:-2] == 32) | (folded[1:-2] == 32) & (folded[2:-1] == 32)
             | (folded[2:-1] == 32) & (folded[3:] == 32))
    for back in (1, 2, 3):
        at = offsets[1:-1] - back
        good[at[(at >= 0) & (at < len(good))]] = False
    kept = np.concatenate([[0], np.cumsum(good)])
    return codes[good], kept[np.minimum(offsets, len(good))]


def slots(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two filter slots of each n-gram."""
    mixed = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(64 - SLOTS_LOG2)).astype(np.int64), \
        ((mixed >> np.uint64(8)) & np.uint64((1 << SLOTS_LOG2) - 1)).astype(np.int64)


@dataclass
class LanguageFilter:
    """The languages in bit order and the slots' bitmasks."""

    languages: list[str]
    masks: np.ndarray

    def __post_init__(self):
        bits = [(self.masks >> np.uint64(i) & np.uint64(1)).mean() for i in range(len(self.languages))]
        self.false_positive = np.array(bits) ** 2

    def shares(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text and language, the corrected share of the text's n-grams that the language contains."""
        codes, bounds = grams(raw, offsets)
        first, second = slots(codes)
        found = self.masks[first] & self.masks[second]
        n = np.maximum(np.diff(bounds), 1)
        out = np.empty((len(offsets) - 1, len(self.languages)))
        for i, fp in enumerate(self.false_positive):
            hits = sums_per_row((found >> np.uint64(i) & np.uint64(1)).astype(np.int8), bounds) / n
            out[:, i] = np.clip((hits - fp) / max(1 - fp, 1e-9), 0, 1)
        return out


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct n-grams of each language with their counts, merged before they are shuffled."""
    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def drained():
        for lang, (codes, counts) in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()),
                                              pa.array(codes.astype(np.int64)), pa.array(counts)],
                                             names=["lang", "gram", "n"])
        held.clear()

    for rows, texts in slices(batches, max_bytes=SLICE_BYTES):
        langs, of = np.unique(np.array(rows.column(1).to_pylist(), dtype=object), return_inverse=True)
        raw, offsets = text_bytes(texts)
        codes, bounds = grams(raw, offsets)
        owner = np.repeat(of.astype(np.int32), np.diff(bounds))
        for i, lang in enumerate(langs):
            found, n = np.unique(codes[owner == i], return_counts=True)
            if lang in held:
                found, at = np.unique(np.concatenate([held[lang][0], found]), return_inverse=True)
                n = np.bincount(at, np.concatenate([held[lang][1], n]), len(found)).astype(np.int64)
            held[lang] = found, n
        if sum(len(x) for x, _ in held.values()) > 4_000_000:
            yield from drained()
    yield from drained()


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilter:
    """Build the filter from every text with a language.

    Rows with a null text or language teach nothing; with none left, the filter
    knows no language.  At most 64 languages fit into a slot; more raise an
    error.  Only the slots reach the caller, whose number is fixed.
    """
    known = docs.select(docs[text_col].cast("string").alias("text"), docs[lang_col].cast("string").alias("lang")) \
        .filter("text is not null and lang is not null")
    counts = known.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    counts = cut_lineage(counts)
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    if len(languages) > 64:
        raise ValueError(f"{len(languages)} languages; a slot holds 64")
    masks = np.zeros(1 << SLOTS_LOG2, np.uint64)
    if languages:
        share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, 1.0 / totals[lang])])
        # The highest bit's value is the negative long.
        bit = F.create_map(*[F.lit(x) for i, lang in enumerate(languages)
                             for x in (lang, int(np.uint64(1 << i).astype(np.int64)))])
        held = (counts.withColumn("share", F.col("n") * share[F.col("lang")])
                .groupBy("gram").agg(F.collect_list(F.struct("share", bit[F.col("lang")].cast("long").alias("bit"))).alias("in"),
                                     F.max("share").alias("top"))
                .select("gram", F.explode("in").alias("in"), "top")
                .filter(F.col("in.share") >= TYPICAL * F.col("top"))
                .groupBy("gram").agg(F.bit_or("in.bit").alias("mask")))

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                first, second = slots(batch.column(0).to_numpy().astype(np.uint32))
                mask = batch.column(1).to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([first, second])),
                                                  pa.array(np.concatenate([mask, mask]))], names=["slot", "mask"])

        filled = held.mapInArrow(place, "slot long, mask long").groupBy("slot").agg(F.bit_or("mask").alias("mask")).toPandas()
        masks[filled["slot"].to_numpy()] = filled["mask"].to_numpy().astype(np.int64).view(np.uint64)
    return LanguageFilter(languages, masks)


def identify(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict every whole text's language.

    Returns ``id_col``, ``lang_pred``, ``score``: the share of the text's
    n-grams that the language contains, 0 to 1, and ``n_grams``, their number.  A null text and one without a
    letter are ``und`` with score 0, and so is every text if the filter knows
    no language.  Ties go to the first language by name; a text too short for
    an n-gram also gets that language, with score 0.
    """
    languages, shared = model.languages, docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, max_bytes=SLICE_BYTES):
            raw, offsets = text_bytes(texts)
            letters = np.array([t != "" and any(map(str.isalpha, t)) for t in texts.to_pylist()], dtype=bool)
            if not languages:
                letters[:] = False
                best, score = np.zeros(len(texts), int), np.zeros(len(texts))
            else:
                shares = shared.value.shares(raw, offsets)
                best = shares.argmax(axis=1)
                score = np.where(letters, shares.max(axis=1), 0.0)
            names = [languages[b] if ok else UNDETERMINED for b, ok in zip(best, letters)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(np.diff(grams(raw, offsets)[1]))],
                                             names=["id", "lang_pred", "score", "n_grams"])

    picked = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = picked.schema["id"].dataType.simpleString()
    return picked.mapInArrow(run, f"id {kind}, lang_pred string, score double, n_grams long").withColumnRenamed("id", id_col)
