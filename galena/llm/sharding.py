"""Shards of equal size from sampled splitters.

Keys are sampled in proportion to the bytes behind them; quantiles of the
sample bound many more ranges than there are shards, of about equal size. A
range that is still overfull, as many copies of one text make it, is subdivided
by document. The measured ranges are then dealt to the shards, the largest
first, each to the shard with the fewest bytes. What was subdivided by document
still goes to one shard if that has room for all of it.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galena.operators.sizing import materialize

SHARDS = 16
RANGES_PER_SHARD = 64
RANGE_BYTES = 1 << 30  # ranges stay below this at any input size
SAMPLES_PER_RANGE = 32
PARTS_PER_SHARD = 8


def _deal(sizes: list[int], groups: list, shards: int) -> list[int]:
    """A shard for every size, so that the sums are as equal as a greedy
    choice makes them. Sizes of one group stay together unless they would fill
    the shard beyond the mean."""
    members: dict = {}
    for i, group in enumerate(groups):
        members.setdefault(group, []).append(i)
    queue = [(-sum(sizes[i] for i in group), group) for group in members.values()]
    heapq.heapify(queue)
    loads, shard_of, mean = [(0, s) for s in range(shards)], [0] * len(sizes), sum(sizes) / shards
    while queue:
        size, group = heapq.heappop(queue)
        load, shard = loads[0]
        if len(group) > 1 and load - size > mean:
            for i in group:
                heapq.heappush(queue, (-sizes[i], [i]))
            continue
        heapq.heapreplace(loads, (load - size, shard))
        for i in group:
            shard_of[i] = shard
    return shard_of


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``shard`` of every document and its ``slot``, a number without gaps
    from 0 in each shard, beside ``doc_id``, ``size`` (UTF-8 bytes of the text
    plus one) and ``text_crc32``.

    The key is a hash of the text, so equal texts lie in one range and with it
    in one shard, unless none has room for them. NULL texts count as empty.
    One row per input row; repeated rows get slots of their own. Only sampled
    keys and one row per range reach the driver.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"), F.xxhash64("doc_id", text).alias("part_key")))
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    ranges = max(shards * RANGES_PER_SHARD, -(-total // RANGE_BYTES))
    share = F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / max(total, 1))
    drawn = F.pmod(F.xxhash64("part_key", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30)) < share
    sample = np.sort(np.array([r.key for r in rows.where(drawn).select("key").collect()], np.int64))
    splitters = np.unique(sample[SAMPLES_PER_RANGE // 2::SAMPLES_PER_RANGE])

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), side="right").astype(np.int32))

    ranged = materialize(rows.withColumn("range", range_of("key")))
    # Overfull ranges are subdivided by text; only what is then still too large
    # for even shards, the copies of one text, is subdivided by document, which
    # also lets several tasks number them.
    by_text = _subdivide(ranged, ["range"], "key", "part", 2 * total / ranges)
    split = _subdivide(by_text, ["range", "part"], "part_key", "subpart", total / shards / PARTS_PER_SHARD)
    place = ["range", "part", "subpart"]
    pieces = split.groupBy(*place).agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy(*place).collect()
    filled, placed = [0] * shards, []
    dealt = _deal([p["size"] for p in pieces], [(p["range"], p["part"]) for p in pieces], shards)
    for piece, number in zip(pieces, dealt):
        placed.append((*(piece[c] for c in place), number, filled[number]))
        filled[number] += piece["n"]
    places = docs.sparkSession.createDataFrame(placed, "range int, part long, subpart long, shard int, first long")
    number = F.expr("row_number() over (partition by range, part, subpart order by key, part_key) - 1")
    return split.withColumn("n", number).join(F.broadcast(places), place).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("n")).alias("slot"))


def _subdivide(rows: DataFrame, group: list[str], key: str, name: str, limit: float) -> DataFrame:
    """Adds ``name``: a part of each group, dealt by ``key``, in as many parts
    as keep the group's bytes below ``limit``. Groups are few."""
    count = F.ceil(F.sum("size") / F.lit(limit or 1.0)).alias("parts")
    parts = rows.groupBy(*group).agg(count)
    return rows.join(F.broadcast(parts), group).withColumn(name, F.pmod(F.xxhash64(key), "parts")).drop("parts")
