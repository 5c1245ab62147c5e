"""Text quality by perplexity under an interpolated modified Kneser-Ney model.

The model predicts characters in a folded alphabet of 32 symbols from the four
before them.  Its counts cover all trusted text and are smoothed by joins of
count tables.  Each language's own quantile of trusted perplexities is the limit
for its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbar.llm.common import cut_lineage, slices, sums_per_row, text_bytes

ORDER = 5
SYMBOLS = 32
#: Share of trusted texts that a language's limit lets pass.
QUANTILE = 0.995

#: White space 0, a-z 1-26, digits 27, punctuation 28, capitals 30, first bytes of
#: other letters 29; their further bytes share the letters' symbols.
_FOLD = np.full(256, 28, np.uint8)
_FOLD[[9, 10, 11, 12, 13, 32]] = 0
_FOLD[97:123] = np.arange(1, 27)
_FOLD[48:58] = 27
_FOLD[65:91] = 30
_FOLD[128:192] = 1 + np.arange(64) % 26
_FOLD[192:] = 29


def gram_codes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of every ``ORDER``-gram inside each text, and each text's offsets in them."""
    symbols = _FOLD[raw].astype(np.int32)
    n = max(len(symbols) - ORDER + 1, 0)
    codes = np.zeros(n, np.int32)
    for j in range(ORDER):
        codes = codes * SYMBOLS + symbols[j:j + n]
    inside = np.ones(n, bool)
    for back in range(1, ORDER):
        at = offsets[1:-1] - back
        inside[at[(at >= 0) & (at < n)]] = False
    kept = np.concatenate([[0], np.cumsum(inside)])
    return codes[inside], kept[np.minimum(offsets, n)]


def count_grams(docs: DataFrame) -> DataFrame:
    """``gram`` and ``n`` for every n-gram of ``text``: how often texts with true ``trusted`` hold it (0: only others do)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, max_bytes=8 << 20):
            codes, bounds = gram_codes(*text_bytes(texts))
            trusted = rows.column(rows.schema.get_field_index("trusted")).to_numpy(zero_copy_only=False)
            found, n = np.unique(codes * 2 + np.repeat(trusted, np.diff(bounds)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found >> 1, pa.int32()), pa.array(n * (found & 1), pa.int64())], names=["gram", "n"])

    return docs.select("trusted", "text").mapInArrow(run, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def kneser_ney(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """``gram`` and ``p``, the probability of its last symbol after the others, for every row of ``counts``.

    Each n-gram's count is joined with the sums of its context and with the
    probability of its shorter n-gram.  Those use continuation counts (how many
    different symbols precede in trusted text).  Each order has three discounts,
    estimated from its counts of counts.
    """
    counts = cut_lineage(counts)
    n1, n2, n3, n4 = (max(n, 1) for n in counts.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first())
    y = n1 / (n1 + 2 * n2)
    d1, d2, d3 = (min(max(k - (k + 1) * y * b / a, 0.05), k) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
    rows = counts.select("gram", "n", F.expr(f"gram div {SYMBOLS}").alias("context"), (F.col("gram") % SYMBOLS ** (order - 1)).alias("shorter"),
                         F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3).alias("taken"))
    contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), F.sum("taken").alias("left"))
    if order > 1:
        lower = kneser_ney(rows.groupBy(F.col("shorter").alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n")), order - 1)
        rows = rows.join(lower.select(F.col("gram").alias("shorter"), F.col("p").alias("lower")), "shorter")
    else:
        rows = rows.withColumn("lower", F.lit(1 / SYMBOLS))
    # A context that no trusted text holds tells nothing: the shorter one decides.
    return rows.join(contexts, "context").select("gram", F.when(
        F.col("total") > 0, (F.col("n") - F.col("taken") + F.col("left") * F.col("lower")) / F.col("total")).otherwise(F.col("lower")).alias("p"))


def learn(docs: DataFrame) -> np.ndarray:
    """Log-probabilities by n-gram code, for all n-grams in ``docs``; rows with true ``trusted`` train the model.

    The rows gathered grow with the different n-grams of the corpus.  The
    alphabet bounds them by 32^5, so the table that documents look them up in
    never exceeds 67 MB.  Without trusted text, every symbol is equally likely.
    """
    found = kneser_ney(count_grams(docs)).select("gram", F.log("p").cast("float").alias("p")).toPandas()
    model = np.zeros(SYMBOLS ** ORDER, np.float16)
    model[found["gram"]] = found["p"]
    return model


def perplexities(docs: DataFrame, model: np.ndarray, text_col: str = "text") -> DataFrame:
    """Add each whole text's ``perplexity`` (null if it is shorter than an n-gram) in place of the text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, text_col):
            codes, bounds = gram_codes(*text_bytes(texts))
            n = np.diff(bounds)
            value = np.exp(-sums_per_row(shared.value[codes].astype(np.float64), bounds) / np.maximum(n, 1))
            yield pa.RecordBatch.from_arrays([*(rows.column(rows.schema.get_field_index(c)) for c in others), pa.array(value, mask=n == 0)],
                                             names=[*others, "perplexity"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text_col)
    return docs.mapInArrow(run, f"{kinds}, perplexity double")


def classify_quality(docs: DataFrame, trusted_col: str, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang") -> DataFrame:
    """Keep texts that read like their language's trusted texts.

    Rows whose ``trusted_col`` is true train the model and set the limits.
    Returns ``id_col``, ``perplexity``, ``limit`` (the language's quantile; null
    languages form one group) and ``kept``.  Null, empty and very short texts
    have no perplexity; they, and texts of a language without trusted text,
    aren't judged and stay.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[lang_col].cast("string").alias("lang"),
                       F.coalesce(docs[trusted_col], F.lit(False)).alias("trusted"), docs[text_col].cast("string").alias("text"))
    scored = cut_lineage(perplexities(rows, learn(rows)))
    limits = scored.filter("trusted").groupBy("lang").agg(F.percentile_approx("perplexity", QUANTILE, 10_000).alias("limit"))
    return (scored.join(limits.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of")), "left")
            .select(F.col("id").alias(id_col), "lang", "perplexity", "limit",
                    F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True)).alias("kept")))
