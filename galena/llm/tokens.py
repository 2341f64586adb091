"""Exact token ids and token counts of whole documents.

Both operators split the work by rows only: nothing is shuffled, and a task
holds one batch of texts, a vocabulary and a bounded memory of pieces it has
already encoded. NULL texts count as empty ones; other columns of the input
are ignored, so their names cannot clash with the results.
"""

from __future__ import annotations

import os
from array import array
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galena.llm.bpe import read_vocabulary, vocabulary

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
WORD_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def decoder(spark: SparkSession, path: str):
    """A column function from packed token ids back to text."""
    source = spark.sparkContext.broadcast(read_vocabulary(path))

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(vocabulary(source.value).decode)

    return decode


def whole_text(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def encode_documents(docs: DataFrame, path: str, spelled: bool = False) -> DataFrame:
    """Token ids of every document: ``doc_id`` and ``token_ids``, the ids as
    little-endian 32-bit integers. With ``spelled``, ``text`` is what the ids
    decode to, in the same pass. One row per input row, repeated rows included;
    an empty or NULL text has no ids."""
    source = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def encode(batches):
        vocab = vocabulary(source.value)
        for batch in batches:
            ids = [vocab.encode(text) for text in batch.column(1).to_pylist()]
            columns = {"doc_id": batch.column(0), "token_ids": pa.array(ids, pa.binary())}
            if spelled:
                columns["text"] = pa.array(map(vocab.decode, ids), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    texts = docs.select("doc_id", whole_text().alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"doc_id {kind}, token_ids binary" + ", text string" * spelled)


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """Adds ``text``, spelled out from ``token_ids``."""
    decode = decoder(encoded.sparkSession, path)
    return encoded.select("doc_id", "token_ids", decode("token_ids").alias("text"))


def prefix_counts(docs: DataFrame, path: str) -> DataFrame:
    """The exact token count at every place where a text may be cut: ``doc_id``,
    ``n_bytes``, and after each piece that the vocabulary splits the text into,
    ``token_counts`` up to there and ``piece_ends``, the bytes of the pieces up to
    there (as the vocabulary normalizes them). Stored once, the counts answer any
    budget (``tokens_in``, ``bytes_within``) without encoding again. One row per
    input row; an empty or NULL text has no pieces."""
    source = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def count(batches):
        vocab = vocabulary(source.value)
        for batch in (b.slice(start, 500) for b in batches for start in range(0, b.num_rows, 500)):
            counts, ends, rows = array("i"), array("i"), [0]
            for text in batch.column(1).to_pylist():
                pieces, running = vocab.running_counts(text)
                counts.extend(running)
                ends.extend(accumulate(map(len, pieces if text.isascii() else (p.encode("utf-8", "replace") for p in pieces))))
                rows.append(len(counts))
            places = pa.array(rows, pa.int32())
            columns = [batch.column(0), pc.binary_length(batch.column(1)).cast(pa.int64()),
                       *(pa.ListArray.from_arrays(places, pa.array(np.array(x, np.int32))) for x in (counts, ends))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "token_counts", "piece_ends"])

    texts = docs.select("doc_id", whole_text().alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(count, f"doc_id {kind}, n_bytes long, token_counts array<int>, piece_ends array<int>")


def tokens_in() -> Column:
    """Tokens of the whole text, from stored counts."""
    return F.coalesce(F.try_element_at("token_counts", F.lit(-1)), F.lit(0)).cast("long")


def bytes_within(limit: int) -> Column:
    """Bytes of the longest start of the text, cut after a piece, that encodes to
    at most ``limit`` tokens, from stored counts."""
    fitting = F.size(F.filter("token_counts", lambda n: n <= limit))
    return F.when(fitting == 0, 0).otherwise(F.try_element_at("piece_ends", fitting)).cast("long")


def count_documents(docs: DataFrame, path: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Length of every document in bytes and tokens, whether it exceeds ``limit``
    tokens, and how many bytes of it fit (``fitting_bytes``)."""
    return prefix_counts(docs, path).select(
        "doc_id", "n_bytes", tokens_in().alias("n_tokens"), (tokens_in() > limit).alias("over_limit"),
        bytes_within(limit).alias("fitting_bytes"))
