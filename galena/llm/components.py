"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galena.operators.sizing import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``edges(a, b)``.

    Returns ``node`` and ``component`` for all nodes that have an edge to
    another node. Every round hangs each node's neighbours onto the smallest
    of them, first the larger neighbours and then the smaller ones (the
    alternating star method); long chains shrink geometrically. The smallest
    neighbour comes from a partial aggregate and a join that Spark can split,
    so a node with very many edges is never held in one task. Each round is
    written to the shared checkpoint folder.
    """
    edges = materialize(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while before != (state := _state(edges)):
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hung = _smallest(larger.where("a != b").distinct())
        edges = materialize(hung.select(F.inline(F.array(
            F.struct("a", F.col("least").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))).where("a != b").distinct())
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _smallest(edges: DataFrame) -> DataFrame:
    """Adds ``least``, the smallest of ``a`` and all its neighbours ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").withColumn("least", F.least("a", "least"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
