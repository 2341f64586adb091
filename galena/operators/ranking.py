"""Top-k, rank filters and distributed dense ranks.

Global ranks are the trap at scale: ``rank().over(Window.orderBy(x))``
without a partition moves every row into one task. The helpers here either
let Spark push a per-partition limit below that single task
(``top_k``, ``rank_at_most``: Spark plans ``TakeOrderedAndProject`` and
``WindowGroupLimit``), or number the distinct values range by range and add
per-range offsets (``dense_rank_desc``), so no task ever holds more than its
range of the distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from galena.operators.sizing import materialize


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``. Add a unique tie-breaker to
    ``order`` so the cut is deterministic."""
    return df.orderBy(*order).limit(k)


def rank_at_most(df: DataFrame, order: Sequence[Column], k: int,
                 name: str = "rank", dense: bool = False,
                 partition_by: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``rank()`` (gaps after ties) or ``dense_rank()`` is at most
    ``k``, ties at the cut kept. Spark evaluates the filter as a
    per-partition group limit before the window's exchange."""
    w = Window.partitionBy(*partition_by).orderBy(*order)
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(name, fn.over(w).cast("int")).filter(F.col(name) <= k)


def magnitude_range(value: Column, ascending: bool) -> Column:
    """The range an integer falls into, in rank order, NULL last: 64 ranges for
    each factor e of its magnitude, so a few thousand cover every long."""
    v = value.cast("double")
    step = F.floor(F.signum(v) * F.log1p(F.abs(v)) * 64).cast("int")
    return F.coalesce(step if ascending else -step, F.lit(2**30))


def dense_rank_table(df: DataFrame, value: str, name: str,
                     partition_by: Sequence[str] = (),
                     num_partitions: int | None = None,
                     ascending: bool = False) -> DataFrame:
    """Distinct (``partition_by``, ``value``) pairs of ``df`` with ``name`` =
    dense rank of ``value`` descending (ascending if asked), NULL last,
    within the partition.

    The pairs are split into ranges of values, numbered inside each range, and
    shifted by the number of values of the same group in earlier ranges, so
    no task holds more than its range. Only the per-range counts (ranges x
    groups rows, a bound fixed by the number of ranges and the few groups)
    are broadcast. Integers fall into ranges by their magnitude, which keeps
    the result one lazy plan, as published views need; other values into
    sampled ranges. Use a partitioned ``Window`` instead when the groups are
    many and small.
    """
    parts = list(partition_by)
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [f"_k{i}" for i in range(len(parts))]
    vals = df.select(*[F.col(p).alias(k) for p, k in zip(parts, keys)],
                     F.col(value).alias("_v")).distinct()
    v_order = F.col("_v").asc_nulls_last() if ascending else F.col("_v").desc_nulls_last()
    order = [F.col(k).asc_nulls_first() for k in keys] + [v_order]
    if isinstance(vals.schema["_v"].dataType, IntegralType):
        ranged = vals.withColumn("_range", magnitude_range(F.col("_v"), ascending))
    else:
        # The numbering and the counts below must see the same ranges, whose
        # bounds are sampled, so the ranged values are written once.
        ranged = materialize(vals.repartitionByRange(n, *order)
                             .withColumn("_range", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local",
        F.row_number().over(Window.partitionBy("_range", *keys).orderBy(v_order)))
    counts = ranged.groupBy("_range", *keys).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        F.col("_range").alias("_o_range"),
        *[F.col(k).alias(f"_o{k}") for k in keys],
        F.coalesce(F.sum("_n").over(Window.partitionBy(*keys).orderBy("_range")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    cond = [local["_range"] == offsets["_o_range"]] + [
        local[k].eqNullSafe(offsets[f"_o{k}"]) for k in keys]
    return (local.join(F.broadcast(offsets), reduce(lambda a, b: a & b, cond))
            .select(*[F.col(k).alias(p) for k, p in zip(keys, parts)],
                    F.col("_v").alias(value),
                    (F.col("_offset") + F.col("_local")).cast("int").alias(name)))


def with_dense_ranks(df: DataFrame, specs: Sequence[tuple[str, str]],
                     partition_by: Sequence[str] = ()) -> DataFrame:
    """Add one dense-rank column per (value, name) in ``specs``. The value
    columns are stacked into one table, tagged with the rank they belong to,
    and ranked in a single distributed pass; each rank then joins back on
    its value."""
    parts = list(partition_by)
    if len({df.schema[v].dataType.simpleString() for v, _ in specs}) != 1:
        out = df
        for value, name in specs:
            out = _join_rank(out, dense_rank_table(df, value, name, parts), parts, value, name)
        return out
    stacked = None
    for i, (value, _) in enumerate(specs):
        one = df.select(*parts, F.lit(i).alias("_which"), F.col(value).alias("_value"))
        stacked = one if stacked is None else stacked.unionByName(one)
    ranked = dense_rank_table(stacked, "_value", "_rank", [*parts, "_which"])
    out = df
    for i, (value, name) in enumerate(specs):
        table = ranked.filter(F.col("_which") == i).select(
            *parts, F.col("_value").alias(value), F.col("_rank").alias(name))
        out = _join_rank(out, table, parts, value, name)
    return out


def _join_rank(df: DataFrame, table: DataFrame, parts: Sequence[str], value: str,
               name: str) -> DataFrame:
    cols = [*parts, value]
    r = table.select(*[F.col(c).alias(f"_r_{c}") for c in cols], name)
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in cols])
    return df.join(r, cond).drop(*[f"_r_{c}" for c in cols])


def dense_rank_desc(df: DataFrame, value: str, name: str,
                    partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``name`` = dense rank of ``value`` descending, NULL last, within
    ``partition_by`` (few, large groups); see ``dense_rank_table``."""
    return with_dense_ranks(df, [(value, name)], partition_by)
