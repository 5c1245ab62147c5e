"""Toxic passages by maximum-scoring segments over token log-odds.

Words get log-odds of toxic against clean text under Dirichlet priors; a
linear-time scan finds every maximal segment of a text, and the best segment's
extreme-value statistic, calibrated on the labelled texts, gives a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbar.llm.common import from_bytes, hashes, slices, text_bytes, words_of

#: Words are counted in three hashed tables of this many cells each, so the model
#: has a fixed size: two for the word, of which the lower log-odds hold, and one
#: for its stem, which speaks for words too rare to tell.
CELLS_LOG2 = 18
CELLS = 1 << CELLS_LOG2
STEM = 5
#: Weight of the Dirichlet prior, in words; its shape is the whole corpus, with
#: at least half a word in each cell.
PRIOR_WORDS = 1000.0
LEAST_PRIOR = 0.5
#: One in so many labelled texts, chosen by its hash, calibrates the score and teaches no words.
CALIBRATION = 4
#: Width of the bins in which the labelled texts' statistics are counted.
BIN = 0.25
#: Log-odds are drawn to zero by this many standard errors.
CAUTION = 2.0
#: Cost of each word in a segment, in nats: what ends a passage.
GAP = 0.1

#: A-Z as a-z, other ASCII but digits as a space.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = 32
_FOLD[48:58] = np.arange(48, 58)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


def _cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word's cell in the three tables, and the texts' offsets in the words."""
    raw, offsets = text_bytes(texts)
    words, codes, bounds = words_of(from_bytes(_FOLD[raw], offsets))
    whole, stem = hashes(words), hashes([w[:STEM] for w in words])
    cells = np.stack([whole >> np.uint64(64 - CELLS_LOG2), whole & np.uint64(CELLS - 1), stem & np.uint64(CELLS - 1)])
    return (cells.astype(np.int64) + np.arange(3)[:, None] * CELLS)[:, codes], bounds


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words per cell over all texts, labelled clean texts and labelled toxic texts of one task."""
    counts = np.zeros((3, 3 * CELLS), np.int64)
    for rows, texts in slices(batches):
        cells, bounds = _cells(texts)
        label = np.repeat(np.array([-1 if x is None else x for x in rows.column(1).to_pylist()]), np.diff(bounds))
        for k, at in enumerate((cells, cells[:, label == 0], cells[:, label == 1])):
            counts[k] += np.bincount(at.ravel(), minlength=3 * CELLS)
    at = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(c[at]) for c in counts)],
                                     names=["cell", "every", "clean", "toxic"])


@dataclass
class ToxicModel:
    """Word scores by cell, the scale of extreme scores, and the calibration line (slope, intercept)."""

    scores: np.ndarray
    scale: float = 1.0
    line: tuple[float, float] = (0.0, 0.0)

    def word_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The score of every word and the texts' offsets in them."""
        cells, bounds = _cells(texts)
        word = np.minimum(self.scores[cells[0]], self.scores[cells[1]])
        return np.where(word > 0, word, self.scores[cells[2]]) - GAP, bounds

    def rarity(self, best: float, n_words: int) -> float:
        """How rare the best segment's score is in clean text of ``n_words`` words.

        The best score of random text follows an extreme-value distribution:
        about ``n exp(-scale * best)`` segments are expected to score as much.
        This is the negative logarithm of that number, within -20 to 20.
        """
        return float(np.clip(self.scale * best - np.log(max(n_words, 1)), -20, 20))

    def probability(self, rarity: float) -> float:
        return float(1 / (1 + np.exp(-(self.line[0] * rarity + self.line[1]))))


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Every maximal-scoring segment (start, end, score) of a score sequence, in one pass.

    Segments are disjoint, and none can be extended or split to score higher.
    Only runs that begin with a positive score matter, so the scan steps over
    the positive words; each segment enters and leaves the stack once.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    stack: list[list] = []  # start, end, sum before the start, sum at the end, nearest earlier with a lower left sum
    for i in np.flatnonzero(scores > 0).tolist():
        start, end, left, right = i, i + 1, sums[i], sums[i + 1]
        while True:
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= left:
                j = stack[j][4]
            if j < 0 or stack[j][3] >= right:
                stack.append([start, end, left, right, j])
                break
            start, left = stack[j][0], stack[j][2]
            del stack[j:]
    return [(s[0], s[1], float(s[3] - s[2])) for s in stack]


def _best(found: list[tuple[int, int, float]]) -> float:
    return max((score for *_, score in found), default=0.0)


def learn(docs: DataFrame, toxic_col: str = "toxic", text_col: str = "text") -> ToxicModel:
    """Learn word log-odds, then the calibration, from the texts whose ``toxic_col`` is 0 or 1.

    Unlabelled texts (null) only shape the prior.  Unless there are texts of
    both kinds, every word scores 0 and every text gets about the share of toxic
    labels (one half without labels).  What reaches the caller has a fixed
    size: the hashed tables and a histogram.
    """
    picked = docs.select(docs[text_col].cast("string").alias("text"), docs[toxic_col].cast("int").alias("toxic"))
    # Words that a text itself has taught would make its own score too sure.
    apart = F.coalesce(F.pmod(F.xxhash64("text"), F.lit(CALIBRATION)) == 0, F.lit(False))
    rows = (picked.select("text", F.when(~apart, F.col("toxic")).alias("toxic")).mapInArrow(_count_words, "cell long, every long, clean long, toxic long")
            .groupBy("cell").agg(*[F.sum(c).alias(c) for c in ("every", "clean", "toxic")]).toPandas())
    every, clean, toxic = (np.bincount(rows["cell"], rows[c], 3 * CELLS) for c in ("every", "clean", "toxic"))
    model = ToxicModel(np.zeros(3 * CELLS))
    if toxic.any() and clean.any():
        # Each word stands in every table once, so any of them sums to all words.
        prior = np.maximum(PRIOR_WORDS * every / every[:CELLS].sum(), LEAST_PRIOR)
        a, b = toxic + prior, clean + prior
        odds = np.log(a / a[:CELLS].sum()) - np.log(b / b[:CELLS].sum())
        model.scores = np.sign(odds) * np.maximum(np.abs(odds) - CAUTION * np.sqrt(1 / a + 1 / b), 0)
        stems = slice(2 * CELLS, None)
        model.scale = _scale(model.scores[stems] - GAP, b[stems] / b[stems].sum())
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for rows, texts in slices(batches):
            scores, bounds = model.word_scores(texts)
            bins = [round(model.rarity(_best(segments(scores[a:b])), b - a) / BIN)
                    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(bins, pa.int32()), rows.column(1)], names=["bin", "toxic"])

    seen = picked.filter(apart & F.col("toxic").isin(0, 1)).mapInArrow(measure, "bin int, toxic int").groupBy("bin", "toxic").count().toPandas()
    model.line = _logistic(seen["bin"].to_numpy(float) * BIN, seen["toxic"].to_numpy(float), seen["count"].to_numpy(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a slightly regularised weighted logistic regression."""
    at, line = np.stack([x / 10, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(40):
        p = 1 / (1 + np.exp(-at @ line))
        slope = at.T @ (weight * (p - y)) + 1e-2 * line
        curve = (at * (weight * p * (1 - p))[:, None]).T @ at + 1e-2 * np.eye(2)
        line -= np.clip(np.linalg.solve(curve, slope), -5, 5)
    return line[0] / 10, line[1]


def _scale(scores: np.ndarray, share: np.ndarray) -> float:
    """The positive root of ``sum(share * exp(x * scores)) = 1``, by bisection."""
    low, high = 1e-3, 8.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if (share * np.exp(mid * scores)).sum() <= 1 else (low, mid)
    return low


def score_texts(docs: DataFrame, model: ToxicModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text.

    Returns ``id_col``, ``score`` (probability of being toxic, 0 to 1) and
    ``passages``: the word positions ``start`` and ``end`` (exclusive) and the
    score of every segment that clean text of that length would reach less
    than once in 20 times.  Null and empty texts have no passages and score as
    a one-word text without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for rows, texts in slices(batches):
            scores, bounds = model.word_scores(texts)
            out, found = [], []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                parts = segments(scores[a:b])
                out.append(model.probability(model.rarity(_best(parts), b - a)))
                found.append([{"start": i, "end": j, "score": s} for i, j, s in parts
                              if model.rarity(s, b - a) > np.log(20)])
            passages = pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(out, pa.float64()), passages],
                                             names=["id", "score", "passages"])

    picked = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = picked.schema["id"].dataType.simpleString()
    return picked.mapInArrow(run, f"id {kind}, score double, passages array<struct<start:long,end:long,score:double>>") \
        .withColumnRenamed("id", id_col)
