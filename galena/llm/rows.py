"""Identity of document rows.

Operators that compare documents with each other tell rows apart by their id
and a hash of their text, so that missing or repeated ids neither drop nor
multiply rows. Rows equal in both are one document given twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_hash(text: str = "text") -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def same_document(a: DataFrame, b: DataFrame) -> Column:
    """Join condition on ``doc_id`` and ``text_hash``; missing ids are equal."""
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``text_hash``, with the whole row in
    ``document``, so that none of its column names can clash with others."""
    return docs.select("doc_id", "text", text_hash().alias("text_hash"),
                       F.struct(*(docs[c] for c in docs.columns)).alias("document"))
