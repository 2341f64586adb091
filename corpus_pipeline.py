"""Prepares a table of documents for training, stage by stage.

Each stage takes the session, the documents its predecessor kept and the
folder of tables, and returns a DataFrame. Between stages the documents are
written to the shared checkpoint folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galena.llm import packing, quality, simhash, substrings, tokens, toxicity
from galena.operators.sizing import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality.keep_passing(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~toxicity.is_held_out())
    return toxicity.keep_clean(docs, labels)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every near-duplicate group."""
    return simhash.keep_first(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that occur earlier."""
    return substrings.cleaned_documents(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents as sequences, dealt into training batches.
    Texts are encoded once, as packing reads the ids twice."""
    encoded = tokens.encode_documents(docs, tokens.vocabulary_path(tokens.BYTE_LEVEL_FILE))
    return packing.pack(materialize(encoded), token_ids="token_ids")


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
