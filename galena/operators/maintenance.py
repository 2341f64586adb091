"""Table maintenance on immutable files: incremental loads, upserts,
get-or-create surrogate keys and constraint checks.

Parquet files are never changed in place. Each operator returns the new
content; ``galena.sources.versioned`` writes it as a new version next to
the old one, so a job never overwrites what it reads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galena.operators.ranking import dense_rank_table
from galena.operators.sizing import materialize


def incremental_load(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Source rows whose ``key`` is above the target's highest key (the
    high-water mark). An empty target takes everything. Rows below the mark
    are never copied, even when missing from the target.

    The mark is one scalar; it becomes a literal filter that reaches the
    source scan, so only new row groups are read.
    """
    mark = target.agg(F.max(key)).first()[0]
    if mark is None:
        return source
    return source.filter(F.col(key) > F.lit(mark))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per ``keys``: the one with the greatest ``order_col``; exact
    ties are broken by the remaining columns. Aggregated with a partial
    (map-side) step, so a hot key costs one row per task before the shuffle."""
    others = [c for c in df.columns if c not in keys and c != order_col]
    picked = df.groupBy(*keys).agg(F.max(F.struct(order_col, *others)).alias("_p"))
    return picked.select(*keys, *[F.col(f"_p.{c}").alias(c) for c in [order_col, *others]]) \
        .select(*df.columns)


def upsert_latest(target: DataFrame, updates: DataFrame, keys: Sequence[str],
                  order_col: str) -> DataFrame:
    """Merge ``updates`` into ``target``: per key the row with the greatest
    ``order_col`` replaces all other columns. ``order_col`` should rank
    updates after target rows."""
    return latest_per_key(target.unionByName(updates), keys, order_col)


def insert_ignore(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key is not yet in ``target`` (one per key): what an
    ``INSERT IGNORE`` would add."""
    fresh = rows.dropDuplicates(list(keys))
    return fresh.join(target.select(*keys), list(keys), "left_anti")


def extend_dimension(existing: DataFrame, names: DataFrame, id_col: str, name_col: str,
                     match_key: Column | None = None) -> DataFrame:
    """Get-or-create surrogate keys.

    ``existing`` holds (``id_col``, ``name_col``); ``names`` holds
    ``name_col``. Existing rows keep their ids. Names not yet present (compared
    on ``match_key``, an expression over ``name_col``; exact text by default)
    take ids after the largest existing id, in ascending name order, with
    ``is_new`` true. Loading the same names again adds nothing.

    New ids come from a range-partitioned numbering, not a global window, so
    no single task holds all new names.
    """
    key = match_key if match_key is not None else F.col(name_col)
    old = existing.select(id_col, name_col).withColumn("_key", key)
    new_names = names.select(name_col).withColumn("_key", key)
    # One spelling per new key: the smallest text.
    new_names = new_names.groupBy("_key").agg(F.min(name_col).alias(name_col))
    fresh = new_names.join(old.select(F.col("_key").alias("_ok")),
                           F.col("_key") == F.col("_ok"), "left_anti")
    top = existing.agg(F.max(id_col)).first()[0] or 0
    numbered = dense_rank_table(fresh, name_col, "_n", ascending=True)
    fresh_rows = numbered.select((F.lit(top) + F.col("_n")).cast("int").alias(id_col),
                                 name_col, F.lit(True).alias("is_new"))
    return (existing.select(F.col(id_col).cast("int").alias(id_col), name_col,
                            F.lit(False).alias("is_new"))
            .unionByName(fresh_rows))


@dataclass(frozen=True)
class Rule:
    """A declared rule: ``kind`` is not_null, unique, foreign_key or
    max_length. ``parent`` and ``parent_column`` name the referenced table
    for foreign keys; ``limit`` is the maximum length in characters."""

    table: str
    column: str
    kind: str
    parent: str | None = None
    parent_column: str | None = None
    limit: int | None = None


def broken_keys(tables: Mapping[str, DataFrame], table: str, rules: Mapping[int, Rule]) -> DataFrame:
    """(rule, key): the repeated keys and the keys without a parent, for all unique
    and foreign-key ``rules`` of a table at once. Only key columns are read, as
    text, and counted per task before they meet."""
    def keys(df: DataFrame, columns: Mapping[int, str]) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(i).alias("rule"), F.col(c).cast("string").alias("key")) for i, c in columns.items()))
        return df.select(F.explode(pairs).alias("k")).select("k.*").where("key IS NOT NULL")

    counts = keys(tables[table], {i: r.column for i, r in rules.items()}).groupBy("rule", "key").agg(F.count("*").alias("copies"))
    unique = [i for i, r in rules.items() if r.kind == "unique"]
    broken = counts.where(F.col("rule").isin(unique) & (F.col("copies") > 1)).select("rule", "key")
    foreign = {i: r for i, r in rules.items() if r.kind == "foreign_key"}
    if foreign:
        parents = reduce(DataFrame.unionByName, [keys(tables[r.parent], {i: r.parent_column}) for i, r in foreign.items()])
        broken = broken.unionByName(counts.where(F.col("rule").isin(list(foreign))).select("rule", "key")
                                    .join(parents, ["rule", "key"], "left_anti"))
    return broken


def broken_rows(tables: Mapping[str, DataFrame], table: str, rules: Sequence[Rule]) -> DataFrame:
    """The rows of ``table`` that break any of ``rules``, whole, with one bit per
    broken rule in ``broken``: bit n for ``rules[n]``. Rules of other tables are
    ignored.

    The table is read once for its keys and once for its rows. Broken keys are
    written in between, so that their size is known when rows are looked up."""
    df, bits = tables[table], []
    own = {i: r for i, r in enumerate(rules) if r.table == table}
    keyed = {i: r for i, r in own.items() if r.kind in ("unique", "foreign_key")}
    found = materialize(broken_keys(tables, table, keyed)) if keyed else None
    for i, r in own.items():
        if i in keyed:
            keys = found.where(F.col("rule") == i).select(F.col("key").alias(f"_key{i}"))
            df = df.join(keys, F.col(r.column).cast("string") == F.col(f"_key{i}"), "left")
            broken = F.col(f"_key{i}").isNotNull()
        elif r.kind == "not_null":
            broken = F.col(r.column).isNull()
        elif r.kind == "max_length":
            broken = F.coalesce(F.char_length(r.column) > r.limit, F.lit(False))
        else:
            raise ValueError(r.kind)
        bits.append(F.when(broken, F.lit(1 << i)).otherwise(0).cast("long"))
    mask = reduce(Column.__add__, bits, F.lit(0).cast("long"))
    return df.select(*tables[table].columns, mask.alias("broken")).where("broken != 0")


def count_violations(spark: SparkSession, rules: Sequence[Rule], broken: Sequence[DataFrame]) -> DataFrame:
    """One row per rule with its number of violating rows, zero included, from the
    results of ``broken_rows``."""
    declared = spark.createDataFrame([(i, r.table, r.column, r.kind) for i, r in enumerate(rules)],
                                     "number int, table_name string, column_name string, rule string")
    masks = reduce(DataFrame.unionByName, [rows.groupBy("broken").agg(F.count("*").alias("rows")) for rows in broken])
    numbers = F.filter(F.sequence(F.lit(0), F.lit(len(rules) - 1)), lambda n: F.getbit("broken", n) == 1)
    found = masks.select(F.explode(numbers).alias("number"), "rows").groupBy("number").agg(F.sum("rows").alias("rows"))
    return declared.join(found, "number", "left").select(
        "table_name", "column_name", "rule", F.coalesce("rows", F.lit(0)).alias("violations"))


def check_constraints(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """One row per rule with its number of violating rows, zero included."""
    named = dict.fromkeys(r.table for r in rules)
    return count_violations(next(iter(tables.values())).sparkSession, rules, [broken_rows(tables, t, rules) for t in named])
