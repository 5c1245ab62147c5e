"""Benchmark decontamination: find test items inside long documents.

MinHash turned to containment: the shingles of an item with the smallest hashes
are a random sample of the item, so a document that holds most of the item
holds most of the sample, however long the document is.  Items are partitioned
by size, with a sample size and a least number of hits for each class.  Every
candidate is verified by the exact share of the item's shingles it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbar.llm.common import cut_lineage, small_side

#: Size classes: up to so many shingles, sample size, least hits.  For an item
#: held to 80 %, each misses less than once in 100,000 times.
SIZE_CLASSES = ((15, 8, 1), (63, 12, 2), (None, 16, 3))


def shingles(text: Column, words: int) -> Column:
    """64-bit hashes of all runs of ``words`` words, in order; null or empty if there is none.

    Words are runs of letters and digits, compared in lower case.
    """
    hashed = F.transform(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    # Bound once as a lambda's argument, so that the words aren't hashed again for each run.
    runs = F.transform(F.array(hashed), lambda h: F.when(F.size(h) >= words, F.transform(
        F.sequence(F.lit(0), F.size(h) - words), lambda i: F.xxhash64(*[h[i + j] for j in range(words)]))))
    return runs[0]


def find_items(docs: DataFrame, items: DataFrame, words: int = 5, threshold: float = 0.8, id_col: str = "doc_id",
               text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Find the items of which a document holds at least ``threshold`` of the shingles.

    Returns ``id_col``, ``item_id_col`` and ``containment`` for each such pair,
    and no row for other documents.  Null texts and those with fewer than
    ``words`` words have no shingles: such documents hold nothing, such items
    are never found.  Rows that share an id count as one document or item.
    """
    parts = (items.select(items[item_id_col].alias("item"), F.explode(shingles(items[item_text_col].cast("string"), words)).alias("shingle"))
             .filter("item is not null").distinct())
    sampled = parts.groupBy("item").agg(F.array_sort(F.collect_set(F.struct(F.xxhash64("shingle").alias("rank"), "shingle"))).alias("parts")) \
        .withColumn("n", F.size("parts"))
    size, need = F.lit(SIZE_CLASSES[-1][1]), F.lit(SIZE_CLASSES[-1][2])
    for most, sample, hits in reversed(SIZE_CLASSES[:-1]):
        size, need = F.when(F.col("n") <= most, sample).otherwise(size), F.when(F.col("n") <= most, hits).otherwise(need)
    sampled = cut_lineage(sampled.select("item", "n", need.alias("need"), F.explode(F.slice("parts", 1, size)).alias("part"))
                          .select("item", "n", "need", "part.shingle"))
    parts = cut_lineage(parts)

    def shared(rows: DataFrame, of: DataFrame) -> DataFrame:
        """The shingles that each document shares with each item, once."""
        found = rows.select("doc", F.explode(shingles(F.col("text"), words)).alias("shingle"))
        return found.join(small_side(of), "shingle").distinct()

    texts = docs.select(docs[id_col].alias("doc"), docs[text_col].cast("string").alias("text")).filter("doc is not null and text is not null")
    candidates = cut_lineage(shared(texts, sampled).groupBy("doc", "item", "n", "need").count().filter("count >= need").select("doc", "item", "n"))
    suspects = texts.join(small_side(candidates.select("doc").distinct()), "doc", "left_semi")
    held = shared(suspects, parts).groupBy("doc", "item").count()
    return (held.join(candidates, ["doc", "item"]).withColumn("containment", F.col("count") / F.col("n"))
            .filter(F.col("containment") >= threshold).select(F.col("doc").alias(id_col), F.col("item").alias(item_id_col), "containment"))
