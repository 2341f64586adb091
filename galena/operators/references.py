"""Deletes that follow declared references between tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galena.operators.sizing import materialize


class Reference(NamedTuple):
    """``child.column`` refers to ``parent.parent_column``."""

    child: str
    column: str
    parent: str
    parent_column: str


def parents_first(tables: Sequence[str], references: Sequence[Reference]) -> list[str]:
    """The tables in an order in which parents come before their children. A table
    may not refer to itself, directly or through others."""
    waiting, ordered = list(tables), []
    while waiting:
        free = [t for t in waiting if all(r.parent not in waiting for r in references if r.child == t)]
        if not free:
            raise ValueError(f"references form a circle: {', '.join(waiting)}")
        ordered += free
        waiting = [t for t in waiting if t not in free]
    return ordered


def delete_with_dependents(tables: Mapping[str, DataFrame], references: Sequence[Reference],
                           conditions: Mapping[str, Column]) -> dict[str, DataFrame]:
    """The rows that stay when those meeting a table's condition are deleted with
    everything that refers to them, over any number of levels.

    A row goes if its own condition holds or a key it refers to belongs to a deleted
    row. Rows whose key was never in the parent table stay, as do rows without a key
    and those whose condition is NULL. Deleted keys are written once, so that their
    size is known when child tables are joined with them."""
    kept, deleted = {}, {}
    for name in parents_first(list(tables), references):
        rows = tables[name].withColumn("_gone", F.coalesce(conditions.get(name, F.lit(False)), F.lit(False)))
        for r in references:
            if r.child == name and r.parent in deleted:
                keys = materialize(deleted[r.parent].select(F.col(r.parent_column).alias("_key")).where("_key IS NOT NULL").distinct())
                rows = rows.join(keys, rows[r.column] == keys["_key"], "left") \
                    .withColumn("_gone", F.col("_gone") | F.col("_key").isNotNull()).drop("_key")
        kept[name] = rows.where("NOT _gone").drop("_gone")
        if name in conditions or any(r.child == name and r.parent in deleted for r in references):
            deleted[name] = rows.where("_gone").drop("_gone")
    return kept
