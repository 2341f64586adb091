"""Centroid clustering of vectors that are sharded by component.

Every vector is cut into column blocks, one per shard, so that a task needs
only its shard's slice of the centroids, however many components vectors have.
An assignment step measures the partial distance to every centroid slice in
each shard, adds the partial distances of a vector over its shards, and takes
the nearest centroid. An update step sums the columns of each cluster and lets
every shard replace its own slice. All arithmetic is in integers, so results do
not depend on how the rows are partitioned.

Vectors travel in groups of some hundreds, one row per group and shard. What
reaches the driver is the centroids and one total per cluster.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galena.operators.sizing import materialize

GROUP_VALUES = 1 << 15   # components of one group of vectors
LARGEST = 1 << 27        # integer components below this keep distances exact


def whole_vectors(vectors: DataFrame, key: str, vector: str, components: int, scale: int) -> DataFrame:
    """``key`` and ``vector`` as the integers floor(scale * x), of the rows whose
    vector has exactly ``components`` finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < math.inf))
    return vectors.where((F.size(vector) == components) & finite).select(
        F.col(key).alias("key"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def column_blocks(whole: DataFrame, components: int, shards: int) -> DataFrame:
    """One row per group of vectors and shard: the group's keys (in shard 0) and
    its columns of that shard, as packed 32-bit integers. Written once, as
    groups are numbered by the task that makes them."""
    kind = whole.schema["key"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size = TaskContext.get().partitionId() << 32, max(1, GROUP_VALUES // components)
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                matrix = part["vector"].flatten().to_numpy().reshape(-1, components)
                if np.abs(matrix).max() >= LARGEST:
                    raise ValueError(f"scaled components must be below {LARGEST}")
                slices = np.array_split(matrix.astype(np.int32), shards, axis=1)
                yield pa.RecordBatch.from_pydict({
                    "group": pa.array([number] * shards, pa.int64()),
                    "shard": pa.array(range(shards), pa.int32()),
                    "keys": pa.array([part["key"].to_pylist()] + [None] * (shards - 1), pa.list_(part["key"].type)),
                    "columns": pa.array([s.tobytes() for s in slices], pa.binary())})
                number += 1

    return materialize(whole.mapInArrow(cut, f"group long, shard int, keys array<{kind}>, columns binary"))


def partial_distances(blocks: DataFrame, slices: list[np.ndarray]) -> DataFrame:
    """Adds ``partial``: per vector the squared distance to every centroid over
    the columns of its shard. Each shard's tasks get their own slice only."""

    def measure(centroids: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for columns in batch["columns"].to_pylist():
                    values = np.frombuffer(columns, np.int32).reshape(-1, centroids.shape[1]).astype(np.int64)
                    found.append(np.stack([((values - c) ** 2).sum(axis=1) for c in centroids], axis=1).tobytes())
                yield batch.append_column("partial", pa.array(found, pa.binary()))
        return run

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in blocks.schema.fields) + ", partial binary"
    return reduce(DataFrame.unionByName, [
        blocks.where(F.col("shard") == number).mapInArrow(measure(part), schema)
        for number, part in enumerate(slices)])


def _nearest(shards: list[dict], clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Cluster and distance of a group's vectors, from all its shards."""
    total = sum(np.frombuffer(s["partial"], np.int64).reshape(-1, clusters) for s in shards)
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _gathered(distances: DataFrame) -> DataFrame:
    """All shards of a group in one row."""
    return distances.groupBy("group").agg(
        F.array_sort(F.collect_list(F.struct("shard", "keys", "columns", "partial"))).alias("shards"))


def updated(blocks: DataFrame, slices: list[np.ndarray]) -> list[np.ndarray]:
    """The centroid slices after one round: per shard and cluster the floor of
    the mean of each column; a cluster without vectors keeps its centroid."""
    clusters, widths = len(slices[0]), [s.shape[1] for s in slices]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = [np.zeros((clusters, w), np.int64) for w in widths], np.zeros(clusters, np.int64)
        for batch in batches:
            for shards in batch["shards"].to_pylist():
                cluster, _ = _nearest(shards, clusters)
                counts += np.bincount(cluster, minlength=clusters)
                for s in shards:
                    np.add.at(sums[s["shard"]], cluster, np.frombuffer(s["columns"], np.int32).reshape(-1, widths[s["shard"]]))
        full = np.flatnonzero(counts)
        for shard, columns in enumerate(sums):
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard] * len(full), pa.int32()), "cluster": pa.array(full, pa.int32()),
                "vectors": pa.array(counts[full]), "sums": pa.array(list(columns[full]), pa.list_(pa.int64()))})

    parts = _gathered(partial_distances(blocks, slices)).mapInArrow(
        add_up, "shard int, cluster int, vectors long, sums array<long>")
    columns = parts.select("shard", "cluster", "vectors", F.posexplode("sums").alias("position", "part"))
    means = columns.groupBy("shard", "cluster", "position").agg(
        F.sum("part").alias("total"), F.sum("vectors").alias("n")).select(
        "shard", "cluster", "position", F.expr("(total - pmod(total, n)) div n").alias("mean"))
    moved = [s.copy() for s in slices]
    for row in means.collect():
        moved[row.shard][row.cluster, row.position] = row["mean"]
    return moved


def first_centroids(whole: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ``seed:key`` has the smallest SHA-256, in that order.
    Equal keys go by their vectors; vectors without a key come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    rows = whole.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    return np.array([r.vector for r in rows], np.int64)


def cluster(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 64,
            clusters: int = 16, updates: int = 3, scale: int = 64, shards: int = 2, seed: int = 1) -> DataFrame:
    """``key``, ``cluster``, squared ``distance`` to its centroid, the sum of
    distances over the cluster (``cluster_inertia``) and over all vectors
    (``inertia``), and ``centroid_sha256``, a digest of the centroid's
    components, for every vector with exactly ``components`` finite ones.

    Other vectors, missing ones included, are left out. Rows given twice count
    twice, and so do missing or repeated keys. With fewer vectors than
    ``clusters`` each starts a cluster; an empty table gives an empty result.
    Ties go to the smaller cluster number. Further columns are ignored."""
    spark, kind = vectors.sparkSession, vectors.schema[key].dataType.simpleString()
    whole = whole_vectors(vectors, key, vector, components, scale)
    start = first_centroids(whole, clusters, seed)
    if not len(start):
        return whole.select(F.col("key").alias(key), *(F.lit(None).cast(t).alias(n) for n, t in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"),
            ("centroid_sha256", "string"))))
    blocks, slices = column_blocks(whole, components, shards), np.array_split(start, shards, axis=1)
    for _ in range(updates):
        slices = updated(blocks, slices)
    n = len(start)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, shards in enumerate(batch["shards"].to_pylist()):
                nearest, distance = _nearest(shards, n)
                yield pa.RecordBatch.from_arrays(
                    [batch["shards"][i].values.field("keys")[0].values, pa.array(nearest, pa.int32()), pa.array(distance)],
                    [key, "cluster", "distance"])

    assigned = materialize(_gathered(partial_distances(blocks, slices)).mapInArrow(
        assign, f"`{key}` {kind}, cluster int, distance long"))
    inertia = {r.cluster: r.inertia for r in
               assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in np.concatenate(slices, axis=1)]
    totals = spark.createDataFrame(
        [(c, i, sum(inertia.values()), digests[c]) for c, i in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(totals), "cluster").select(key, "cluster", "distance", *totals.columns[1:])
