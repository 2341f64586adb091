"""Aggregating a fact table onto its dimensions, fact grain first.

The reports group fact lines by a dimension row or attribute. Joining every
fact line to the dimension first would shuffle the whole fact table on the
join key, and a hot key (one customer or product holding a large share of
the lines) would land in one task. Instead the lines are aggregated per fact
key with map-side partial aggregation, and only that key-sized result meets
the dimension. Lines whose key is missing from the dimension ("orphans")
share one group with NULL dimension columns, as a left join would give.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galena.operators.sizing import materialize

# Lines that one task groups at a time for a distinct count.
LINES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Measure:
    """One aggregate: ``kind`` is sum, min, max, count (non-NULL values),
    rows (all lines) or distinct (exact distinct count)."""

    name: str
    kind: str
    column: str | None = None

    def direct(self) -> Column:
        c = F.col(self.column) if self.column else None
        if self.kind == "sum":
            return F.sum(c).alias(self.name)
        if self.kind == "min":
            return F.min(c).alias(self.name)
        if self.kind == "max":
            return F.max(c).alias(self.name)
        if self.kind == "count":
            return F.count(c).alias(self.name)
        if self.kind == "rows":
            return F.count(F.lit(1)).alias(self.name)
        if self.kind == "distinct":
            return F.count_distinct(c).alias(self.name)
        raise ValueError(f"unknown measure kind {self.kind}")

    def combine(self) -> Column:
        """Merge per-key partial results of this measure."""
        c = F.col(self.name)
        if self.kind in ("sum", "count", "rows"):
            return F.sum(c).alias(self.name)
        if self.kind == "min":
            return F.min(c).alias(self.name)
        if self.kind == "max":
            return F.max(c).alias(self.name)
        raise ValueError(f"{self.kind} does not combine across keys")


def attach(per_key: DataFrame, dim: DataFrame, key: str,
           attributes: Sequence[str]) -> DataFrame:
    """Left-join dimension attributes onto rows already aggregated per key.
    Both sides are key-sized; keys are unique on the dimension side."""
    cols = [key, *[a for a in attributes if a != key]]
    right = dim.select(*[F.col(c).alias(f"_d_{c}") for c in cols])
    joined = per_key.join(right, F.col(key) == F.col(f"_d_{key}"), "left")
    return joined.select(*per_key.columns, *[F.col(f"_d_{c}").alias(c if c != key else "_dim_key")
                                              for c in cols])


def rollup_to_attributes(lines: DataFrame, dim: DataFrame, key: str,
                         by: Sequence[str], measures: Sequence[Measure],
                         extra_keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``lines`` by dimension attributes ``by`` (and line columns
    ``extra_keys``, such as a year) for combinable measures. Orphan lines
    fall into the group whose attributes are all NULL."""
    per_key = lines.groupBy(key, *extra_keys).agg(*[m.direct() for m in measures])
    with_attrs = attach(per_key, dim, key, by)
    return with_attrs.groupBy(*extra_keys, *by).agg(*[m.combine() for m in measures])


def with_known_keys(lines: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """``lines`` with a column ``_known``: their key, or NULL where ``dim``
    lacks it.

    The missing keys are found on the distinct keys alone and written once, so
    the planner knows their size: it broadcasts a few of them and joins many
    with a shuffle.
    """
    missing = materialize(lines.select(key).distinct().join(dim.select(key), key, "left_anti"))
    marked = lines.join(missing.select(F.col(key).alias("_missing")), F.col(key) == F.col("_missing"), "left")
    return marked.withColumn("_known", F.when(F.col("_missing").isNull(), F.col(key))).drop("_missing")


def rollup_dealt(lines: DataFrame, key: str, measures: Sequence[Measure], tasks: int) -> DataFrame:
    """Aggregate ``lines`` by ``key`` with exact distinct counts in bounded memory.

    Lines are hardly fewer once grouped by key and counted value, so grouping
    them where they are read would hold most of a file's lines in one task. They
    are dealt out by these pairs to ``tasks`` tasks first, and each distinct
    count takes its own two columns.
    """
    distinct = [m for m in measures if m.kind == "distinct"]
    others = [m for m in measures if m.kind != "distinct"]
    if not distinct:
        return lines.groupBy(key).agg(*[m.direct() for m in others])
    per_key = None
    for m in distinct:
        along = others if per_key is None else []
        pairs = lines.select(F.col(key).alias("_key"), F.col(m.column).alias("_value"), *dict.fromkeys(o.column for o in along if o.column))
        pairs = pairs.repartition(tasks, "_key", "_value").groupBy("_key", "_value")
        pairs = pairs.agg(*[o.direct() for o in along]) if along else pairs.count()
        counts = pairs.groupBy("_key").agg(F.count("_value").alias(m.name), *[o.combine() for o in along])
        if per_key is None:
            per_key = counts.withColumnRenamed("_key", key)
        else:
            per_key = per_key.join(counts, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")
    return per_key.select(key, *[m.name for m in measures])


def rollup_to_rows(lines: DataFrame, dim: DataFrame, key: str,
                   attributes: Sequence[str], measures: Sequence[Measure],
                   as_view: bool = False) -> DataFrame:
    """One row per dimension key present in ``lines`` plus one row with NULL
    key and attributes for all orphan lines together, with exact measures,
    distinct counts included.

    Distinct counts do not merge across keys, so orphan lines are aggregated
    together, under a NULL key (see ``with_known_keys``). With
    ``as_view`` nothing is written and every line looks its key up among the
    dimension's keys instead, so that a view over the result stays right as
    lines and dimension rows arrive.
    """
    lines = lines.select(*dict.fromkeys([key, *(m.column for m in measures if m.column)]))
    if as_view:
        keys = dim.select(F.col(key).alias("_known"))
        lines = lines.join(keys, F.col(key) == F.col("_known"), "left")
        per_key = lines.groupBy("_known").agg(*[m.direct() for m in measures])
    else:
        tasks = max(lines.sparkSession.sparkContext.defaultParallelism, lines.count() // LINES_PER_TASK + 1)
        per_key = rollup_dealt(with_known_keys(lines, dim, key), "_known", measures, tasks)
    return attach(per_key.withColumnRenamed("_known", key), dim, key, attributes).drop("_dim_key")


def rollup_to_keys(lines: DataFrame, dim: DataFrame, key: str,
                   attributes: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    """As ``rollup_to_rows`` for combinable measures only: per-key partials
    meet the dimension, and the orphan keys' partials merge into the NULL
    row."""
    per_key = lines.groupBy(key).agg(*[m.direct() for m in measures])
    with_attrs = attach(per_key, dim, key, attributes)
    attrs = [a for a in attributes if a != key]
    return (with_attrs.groupBy(F.col("_dim_key").alias(key), *attrs)
            .agg(*[m.combine() for m in measures]))
