"""The corpus operators over a folder of tables, with production settings.

Each function takes the session and the folder, applies one operator to its
whole table and returns the full result, one row per input row. Long values
(token ids, decoded or cleaned texts) are returned as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galena.llm import (centroids, divergence, packing, quality, sharding, simhash, substrings, tokens, toxicity,
                        url_reputation, warc)
from galena.session import run_folder


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encodes every document, decodes the ids again, and gives the number of
    tokens with digests of the ids and of the decoded text."""
    path = tokens.vocabulary_path(tokens.BYTE_LEVEL_FILE)
    decoded = tokens.encode_documents(documents(spark, root), path, spelled=True)
    return decoded.select(
        "doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed the context."""
    return tokens.count_documents(documents(spark, root), tokens.vocabulary_path(tokens.WORD_FILE))


def length_packing(spark: SparkSession, root: str) -> DataFrame:
    """Every document dealt into length buckets and token-budget batches."""
    return packing.pack(documents(spark, root))


def url_reputation_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each page, by editorial rules and host reputation."""
    return url_reputation.judge(spark.read.parquet(f"{root}/pages.parquet"))


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and failed rules of every document, and the verdicts of
    the two base rules and of the current policy."""
    measured = quality.ledger(documents(spark, root))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes("base-1")).alias("base_failed"),
        quality.passes(quality.CURRENT_POLICY).alias("kept"), "failures")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.group(documents(spark, root)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many repeat earlier passages, and a
    digest of the words that stay, joined by single spaces."""
    words = F.trim(F.regexp_replace("cleaned.text", r"[ \t-\r]+", " "))
    return substrings.remove_repeats(documents(spark, root)).select(
        "document.doc_id", "cleaned.n_words", "cleaned.n_removed", F.sha2(words, 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document dealt to one of 16 shards of nearly equal bytes."""
    return sharding.shard(documents(spark, root)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three ids in
    four; the others are marked as held out."""
    docs = documents(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~toxicity.is_held_out())
    scored = docs.select("doc_id", toxicity.is_held_out().alias("held_out"),
                         toxicity.scorer(docs, labels)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def centroid_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The nearest of 16 centroids for every whole embedding, after three
    updates, with the spread of its cluster and of all clusters."""
    return centroids.cluster(spark.read.parquet(f"{root}/embeddings.parquet"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far every source is from the others of its language in the words it
    uses, and the words that set it apart most."""
    return divergence.audit(documents(spark, root))


def web_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its archive record gives it, after all pages have been
    written to archives and read back."""
    written = warc.write(spark.read.parquet(f"{root}/pages.parquet"), run_folder(spark, "web_archives", root))
    page = "cast(nullif(substring_index({}, ':', -1), '') as bigint)"
    return warc.read(written, with_payload=False).select(
        F.expr(page.format("record_id")).alias("page_id"), "payload_bytes",
        F.when(F.col("intact"), F.col("payload_digest")).otherwise(
            F.raise_error(F.concat(F.lit("digests differ in "), "archive"))).alias("payload_digest"),
        "record_type", F.expr(page.format("refers_to")).alias("refers_to"))
