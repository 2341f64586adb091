"""Lookups and conditional splits of a row flow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(ref: DataFrame, key: str, order_col: str) -> DataFrame:
    """One reference row per ``key``: the one with the smallest ``order_col``
    (ties broken by the remaining columns), so a lookup never multiplies the
    input."""
    others = [c for c in ref.columns if c not in (key, order_col)]
    picked = ref.groupBy(key).agg(F.min(F.struct(order_col, *others)).alias("_p"))
    return picked.select(key, *[F.col(f"_p.{c}").alias(c) for c in [order_col, *others]])


def lookup_first(df: DataFrame, ref: DataFrame, on: Column, ref_key: str,
                 order_col: str, columns: Sequence[str],
                 how: str = "left") -> DataFrame:
    """Add ``columns`` of the first matching ``ref`` row (by ``order_col``) to
    each row of ``df``; misses keep NULLs (``how='left'``) or drop
    (``how='inner'``)."""
    r = first_per_key(ref.select(ref_key, order_col, *columns), ref_key, order_col)
    joined = df.join(r, on == F.col(ref_key), how)
    return joined.drop(ref_key, order_col)


def lookup_split(df: DataFrame, ref: DataFrame, on: Column, ref_key: str,
                 order_col: str, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(matched rows with ``columns``, unmatched rows unchanged)."""
    r = first_per_key(ref.select(ref_key, order_col, *columns), ref_key, order_col) \
        .withColumn("_matched", F.lit(True))
    joined = df.join(r, on == F.col(ref_key), "left")
    matched = joined.filter(F.col("_matched").isNotNull()).drop(ref_key, order_col, "_matched")
    rest = joined.filter(F.col("_matched").isNull()).select(*df.columns)
    return matched, rest


def conditional_split(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """(rows where ``predicate`` is true, all other rows). A NULL predicate
    goes to the second output, so the two outputs partition the input."""
    p = F.coalesce(predicate, F.lit(False))
    return df.filter(p), df.filter(~p)


def keep_duplicated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key occurs more than once. Counted with a partial
    aggregate, not a window over the key, so a hot key is never gathered
    into one task; the semi-join can be split where a key is hot."""
    repeated = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).drop("_n"))
    return df.join(repeated, list(keys), "left_semi")


def multicast(df: DataFrame, writers) -> None:
    """Send one result to several sinks: ``df`` is persisted once, each
    writer (a function of the DataFrame) runs, and the cache is released."""
    df.persist()
    try:
        for write in writers:
            write(df)
    finally:
        df.unpersist()
