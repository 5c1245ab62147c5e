"""From raw documents to token ids, in five stages.

Each stage takes all rows that the one before kept, written as Parquet and read
again, so a lost executor never costs an earlier stage.

    PYTHONPATH=. python corpus_pipeline.py IN OUT
"""

from __future__ import annotations

import os
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbar.llm import byte_bpe, decontaminate, language_id, near_duplicates, sanitize
from fleetbar.llm.common import cut_lineage, small_side, table
from fleetbar.session import build_session, work_root

#: A text stays if at least this share of its n-grams belongs to one language.
LEAST_LANGUAGE_SHARE = 0.5
#: A text with fewer n-grams, such as a lone name, can't be judged by that share.
LEAST_GRAMS = 12


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``gone``; rows with a null id stay."""
    return docs.join(small_side(cut_lineage(gone.select("doc_id").distinct())), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter, and texts that read like no known language.

    Each half of the texts is judged by what the other half teaches, so no text
    vouches for itself; copies are in the same half.  Where the other half
    teaches no language, and where a text is too short to judge, letters suffice.
    """
    gone = docs.filter(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).select("doc_id")
    first = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
    for judged, taught in ((first, ~first), (~first, first)):
        model = language_id.learn(docs.filter(taught))
        if model.languages:
            found = language_id.identify(docs.filter(judged), model)
            gone = gone.union(found.filter((F.col("n_grams") >= LEAST_GRAMS) & (F.col("score") < LEAST_LANGUAGE_SHARE)).select("doc_id"))
    return _without(docs, gone)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once."""
    groups = cut_lineage(near_duplicates.group_near_duplicates(docs, words=5, threshold=0.8))
    single = _without(docs, groups.filter("not kept"))
    repeated = small_side(cut_lineage(groups.filter("kept").groupBy("doc_id").count().filter("count > 1").select("doc_id")))
    once = single.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return single.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, decontaminate.find_items(docs, table(spark, sf_dir, "benchmark")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    return sanitize.sanitize_texts(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, as little-endian unsigned 32-bit integers."""
    return byte_bpe.encode_texts(docs).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` below ``sf_dir``; returns the last one's result."""
    docs, folder = table(spark, sf_dir, "documents"), f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    run(build_session(os.environ.get("MASTER", "local[*]"), "corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
