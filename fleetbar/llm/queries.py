"""The operators applied to the standard tables, one query each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbar.llm import (byte_bpe, decontaminate, id_files, language_id, near_duplicates, perplexity,
                          repeated_lines, sanitize, token_alignment, toxicity, url_rules, vector_join)
from fleetbar.llm.common import held_out, small_side, table


def byte_token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the bytes they decode to, as digests."""
    return byte_bpe.encode_texts(table(spark, base_dir, "documents")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by the longest URL rule that fits it."""
    return url_rules.filter_urls(table(spark, base_dir, "pages"))


def quality_by_perplexity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that read like trusted text; those labelled as good train the model."""
    trusted = table(spark, base_dir, "labels").filter("quality = 1").select("doc_id").distinct().withColumn("trusted", F.lit(True))
    return perplexity.classify_quality(table(spark, base_dir, "documents").join(small_side(trusted), "doc_id", "left"), "trusted")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each document is toxic; a quarter of the labels is held out."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    labels = table(spark, base_dir, "labels").filter(~held_out("doc_id")).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxicity.learn(docs.join(small_side(labels), "doc_id", "left"))
    return toxicity.score_texts(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "passages")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: 3-word shingles, similarity 0.85."""
    return near_duplicates.group_near_duplicates(table(spark, base_dir, "documents"), words=3, threshold=0.85)


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' token ids as coded blocks, and read each document's place back from them."""
    path = id_files.write_ids(table(spark, base_dir, "documents"))
    return id_files.read_documents(spark, path)


def vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return vector_join.link_vectors(table(spark, base_dir, "embeddings"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out."""
    docs = table(spark, base_dir, "documents")
    model = language_id.learn(docs.filter(~held_out("doc_id")))
    return language_id.identify(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that documents hold to at least 80 %."""
    return decontaminate.find_items(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and digests of the personal data in every document."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return sanitize.personal_spans(table(spark, base_dir, "documents")).select(
        "doc_id", *map(count, sanitize.PATTERNS),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"), listed("spans").alias("spans"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one holds: line counts and a digest of the rest."""
    return repeated_lines.drop_repeated_lines(table(spark, base_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How two tokenizers cut every document, with the corpus-wide counts of the ids that share bytes."""
    found = token_alignment.align_tokens(table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
