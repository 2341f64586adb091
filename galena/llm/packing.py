"""Length buckets and token-budget batches.

Sequences of one batch are padded to a common length. The global histogram of
lengths, at most one row per length up to the window, decides by dynamic
programming which bucket bounds waste the least padding; batches are then
filled inside each bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8192  # longest sequence, in tokens
BUDGET = 65536  # padded tokens of a batch
BUCKETS = 16
GROUP_ROWS = 100_000  # sequences numbered together in one task
GROUP_TOKENS = 1 << 26  # and their tokens at most, where they are carried along


def bucket_bounds(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """The bounds of at most ``buckets`` buckets with the least padding in
    total. Lengths are ascending; the last bound is the largest length."""
    size, rows = np.array(lengths, float), np.concatenate([[0], np.cumsum(np.array(counts, float))])
    n = len(lengths)
    best, cuts = np.concatenate([[0], size * rows[1:]]), []  # best[j]: padded tokens of the first j lengths
    for _ in range(1, min(buckets, n)):
        following, cut = best.copy(), np.zeros(n + 1, int)
        for j in range(1, n + 1):
            padded = best[:j] + size[j - 1] * (rows[j] - rows[:j])
            cut[j] = int(padded.argmin())
            following[j] = padded[cut[j]]
        best = following
        cuts.append(cut)
    bounds, end = [], n
    for cut in reversed(cuts):
        if end:
            bounds.append(lengths[end - 1])
            end = int(cut[end])
    if end:
        bounds.append(lengths[end - 1])
    return sorted(set(bounds))


def pack(docs: DataFrame, length: Column | None = None, token_ids: str | None = None, window: int = WINDOW, budget: int = BUDGET,
         buckets: int = BUCKETS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Deals documents into batches of at most ``budget`` padded tokens.

    ``length`` is the number of tokens; by default the bytes of the text, as
    byte-level models read it. Documents longer than ``window`` are cut into
    sequences, so no token is lost: each row is one sequence with its
    ``start`` and ``length`` in the document, the ``bucket`` it is padded to,
    and its ``batch`` and ``slot``. NULL and empty texts are sequences of
    length 0. Sequences of a bucket are numbered in hashed groups of about
    ``group_rows``, so no task orders a whole bucket; each group ends with one
    batch that may be partly filled. Repeated rows are packed like others.

    ``token_ids`` names a column with the ids of a document, four bytes each; it
    gives the lengths, and each sequence then holds its own ``token_ids``.
    """
    if length is None:
        length = F.expr(f"octet_length({token_ids}) div 4") if token_ids else F.octet_length("text")
    ids = [docs[token_ids].alias("ids")] if token_ids else []
    tokens = docs.select("doc_id", F.coalesce(length.cast("long"), F.lit(0)).alias("tokens"), *ids)
    starts = F.sequence(F.lit(0), F.greatest(F.col("tokens") - 1, F.lit(0)), F.lit(window))
    own_ids = [F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * length as int))").alias("token_ids")] if token_ids else []
    cut = (tokens.select("*", F.explode(starts).alias("start"))
           .withColumn("length", F.least(F.col("tokens") - F.col("start"), F.lit(window)))
           .select("doc_id", "start", "length", *own_ids))
    histogram = sorted(map(tuple, cut.groupBy("length").count().collect()))
    if not histogram:
        histogram = [(0, 0)]
    bounds = bucket_bounds([n for n, _ in histogram], [c for _, c in histogram], buckets)

    def per_bucket(value) -> Column:
        return F.coalesce(*(F.when(F.col("length") <= bound, F.lit(value(bound))) for bound in bounds))

    def groups(bound: int) -> int:
        below = max((b for b in bounds if b < bound), default=-1)
        rows = min(group_rows, GROUP_TOKENS // max(bound, 1)) if token_ids else group_rows
        return -(-sum(c for n, c in histogram if below < n <= bound) // rows) or 1

    capacity = {bound: max(1, budget // max(bound, 1)) for bound in bounds}
    grouped = cut.select(
        "*", per_bucket(lambda b: b).alias("bucket"), per_bucket(capacity.get).alias("capacity"),
        F.pmod(F.xxhash64("doc_id", "start"), per_bucket(groups)).alias("part"))
    number = F.expr("row_number() over (partition by bucket, part order by doc_id, start, length) - 1")
    numbered = grouped.withColumn("n", number)
    return numbered.select(
        "doc_id", "start", "length", "bucket",
        F.concat_ws("-", "bucket", "part", F.expr("n div capacity")).alias("batch"),
        F.expr("cast(n % capacity as int)").alias("slot"), *(["token_ids"] if token_ids else []))
