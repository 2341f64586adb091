"""Row numbers and running sums over one global order, or within few large
groups.

A window without a partition moves every row into one task. Here the rows are
dealt into ranges of the order, numbered and summed inside each range, and
shifted by what lies before the range. No task holds more than a range, however
large a group is. For many small groups a plain partitioned ``Window`` is
simpler.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galena.operators.sizing import materialize


def number_rows(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = (),
                position: str = "position", sums: Mapping[str, str] | None = None) -> DataFrame:
    """Adds ``position``, the row's number from 1 in ``order`` within
    ``partition_by``, and for each (name, column) of ``sums`` the sum of that
    column over this and all earlier rows, NULL counting as 0. Rows that tie in
    ``order`` are numbered in any order, so add a unique last column.

    The ranges are written once, as their bounds are sampled. Only groups that go
    on from an earlier range need shifting, which is at most one per range."""
    keys, sums = list(partition_by), dict(sums or {})
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(ranges, *(F.col(k).asc_nulls_first() for k in keys), *order)
                         .withColumn("_range", F.spark_partition_id()))
    inside = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    numbered = ranged.withColumns({
        position: F.row_number().over(Window.partitionBy("_range", *keys).orderBy(*order)).cast("long"),
        **{name: F.coalesce(F.sum(column).over(inside), F.lit(0)) for name, column in sums.items()}})
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range", *keys).agg(
        F.count("*").alias("_before"), *(F.coalesce(F.sum(c), F.lit(0)).alias(f"_before_{name}") for name, c in sums.items()))
    shifts = totals.select(
        *(F.col(c).alias(f"_shift_{c}") for c in ("_range", *keys)), F.sum("_before").over(before).alias("_before"),
        *(F.sum(f"_before_{name}").over(before).alias(f"_before_{name}") for name in sums)).where("_before IS NOT NULL")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_shift_{c}")) for c in ("_range", *keys)])
    shifted = numbered.join(F.broadcast(shifts), same, "left")
    return shifted.select(*df.columns, *(
        (F.col(name) + F.coalesce(shift, F.lit(0))).alias(name)
        for name, shift in {position: "_before", **{name: f"_before_{name}" for name in sums}}.items()))
