"""Group the spelling variants of a corpus's words by an exact join on PartEnum signatures.

A word is seen as the set of its letters, each numbered by how often it occurred
before (``noon``: n1, o1, o2, n2).  One replaced letter changes two elements of
that set, one inserted or deleted letter changes one.  The elements are dealt
into parts; of two sets that differ by at most ``k`` elements, all but ``k``
parts agree, so the words share one of the signatures that enumerate the parts
kept.  Equal signatures are joined, and the words themselves decide.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbar.llm.common import cut_lineage, from_bytes, slices, text_bytes, words_of
from fleetbar.llm.perfect_hash import scramble

#: Parts of the letter sets, by how many elements two sets may differ.
PARTS = {1: 3, 2: 4}

_LOWER = np.full(256, 32, dtype=np.uint8)
_LOWER[97:123] = np.arange(97, 123)
_LOWER[65:91] = np.arange(97, 123)


def plain_letters(raw: np.ndarray) -> np.ndarray:
    """UTF-8 text as bytes, with A-Z in lower case and spaces for all but A-Z, a-z and U+00C0 to U+00FF."""
    clean = _LOWER[raw]
    # The other letters are C3 and a second byte; nothing else has a C3.
    lead = np.flatnonzero(raw == 0xC3)
    clean[lead], clean[lead + 1] = 0xC3, raw[lead + 1]
    return clean


def count_words(docs: DataFrame, min_chars: int = 6, min_count: int = 5, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` of all runs of letters in the texts that are long and frequent enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices(batches):
            raw, offsets = text_bytes(texts)
            words, codes, _ = words_of(from_bytes(plain_letters(raw), offsets))
            words, uses = pa.array(words, pa.string()), pa.array(np.bincount(codes, minlength=len(words)))
            long = pc.greater_equal(pc.utf8_length(words), min_chars)
            yield pa.RecordBatch.from_arrays([words.filter(long), uses.filter(long)], names=["word", "n"])

    return (docs.select(docs[text_col].cast("string").alias("text")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def signatures(words: pa.Array) -> np.ndarray:
    """One row per word: the values of which it shares one with every word one edit away.

    One edit leaves the first or the second half of the shorter word as it is, so
    that half is part of each value.  Words of equal length may differ by two
    elements, others by one.
    """
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = np.append(0, np.cumsum(sizes))
    word = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(letters)) - bounds[word]

    order = np.lexsort((letters, word))
    fresh = np.append(True, (np.diff(letters[order]) != 0) | (np.diff(word[order]) != 0))[:len(order)]
    number = np.zeros(len(letters), np.int64)
    number[order] = np.arange(len(order)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]

    def mixed(numbers: np.ndarray) -> np.ndarray:
        return scramble(letters << np.uint64(32) | (numbers + 1).astype(np.uint64))

    def total(values: np.ndarray, where: np.ndarray) -> np.ndarray:
        return np.diff(np.append(np.uint64(0), np.cumsum(np.where(where, values, np.uint64(0))))[bounds])

    elements, values = mixed(number), []
    for k, shorter in ((2, sizes), (1, sizes), (1, sizes - 1)):
        parts = [total(elements, elements % np.uint64(PARTS[k]) == j) for j in range(PARTS[k])]
        half = shorter // 2
        rest = place - (sizes - shorter + half)[word]
        kind = scramble((shorter + 2).astype(np.uint64) << np.uint64(8) | np.uint64(k))
        halves = [scramble(total(mixed(place), place < half[word]) + kind), scramble(total(mixed(rest), rest >= 0) - kind)]
        for i, kept in enumerate(itertools.combinations(parts, PARTS[k] - k)):
            values += [scramble(sum(kept, np.uint64(i)) ^ side) for side in halves]
    return np.stack(values, axis=1)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words (``a``, ``b``, with ``n_a`` and ``n_b``) that differ by one inserted, deleted or replaced letter, both ways."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = signatures(batch.column(0))
            taken = batch.take(pa.array(np.repeat(np.arange(len(batch)), found.shape[1])))
            yield pa.RecordBatch.from_arrays([pa.array(found.ravel().view(np.int64)), *taken.columns], names=["signature", "word", "n"])

    signed = cut_lineage(words.mapInArrow(run, "signature long, word string, n long"))
    a, b = (signed.select("signature", F.col("word").alias(x), F.col("n").alias(f"n_{x}")) for x in "ab")
    near = (F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)
    pairs = cut_lineage(a.join(b, "signature").filter(near).select("a", "n_a", "b", "n_b").distinct())
    return pairs.union(pairs.select("b", "n_b", "a", "n_a"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` to the end, doubling the step each time."""
    found = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        following = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = cut_lineage(found.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        found = longer.drop("moved")
        if longer.filter("moved").isEmpty():
            return found


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Lead each word to the form that it is most likely a misspelling of.

    ``words`` has a ``word`` and its count ``n``, one row each; null words are
    left out.  A word's ``form`` is the most frequent of its near words (those one
    inserted, deleted or replaced character away; among equals the first in
    code-point order), if that is at least ``ratio`` times as frequent as the word.
    ``root`` is where the forms end, the word itself if it has none; ``n_near``
    counts the near words, and ``form_n`` is the form's count.
    """
    words = cut_lineage(words.select("word", "n").filter("word is not null"))
    best = near_words(words).groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("order"), F.col("b").alias("form"))).alias("best"))
    found = words.join(best, "word", "left")
    likely = -F.col("best.order") >= ratio * F.col("n")
    found = cut_lineage(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                     F.when(likely, F.col("best.form")).alias("form"), F.when(likely, -F.col("best.order")).alias("form_n")))
    return (found.join(_roots(found.filter("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_variants(docs: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5, text_col: str = "text") -> DataFrame:
    """The words of all texts, each led to the form that it is most likely a misspelling of.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, of at
    least ``min_chars`` characters and ``min_count`` occurrences.  Null and empty
    texts have none; repeated rows count each; other columns are ignored.
    Returns the columns of ``group_variants``.
    """
    return group_variants(count_words(docs, min_chars, min_count, text_col), ratio)
