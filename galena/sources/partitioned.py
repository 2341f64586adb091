"""Tables whose partitions are replaced one by one.

A table is a list of partitions, each with the folder that holds its rows. An
upsert writes new folders for the partitions it touches and a new version of the
list; all others keep their files. Nothing is overwritten, so readers of an older
list are not disturbed, and a stopped upsert changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galena.sources.versioned import read_latest, write_next

PART = "_part"


def _folders(spark: SparkSession, root: str, name: str) -> dict[int, str]:
    listed = read_latest(spark, root, f"{name}_partitions")
    return {r.part: r.folder for r in listed.collect()} if listed else {}


def partition_folders(spark: SparkSession, root: str, name: str) -> dict[int, str]:
    """The folder of every partition of a table."""
    return _folders(spark, root, name)


def read_partitions(spark: SparkSession, root: str, name: str, schema, parts: Sequence[int] | None = None) -> DataFrame:
    """The rows of the table, or of some of its partitions."""
    folders = [folder for part, folder in _folders(spark, root, name).items() if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def upsert_rows(rows: DataFrame, root: str, name: str, keys: Sequence[str], part: Column) -> None:
    """Put ``rows`` into the table in place of those with equal ``keys``, which are
    unique in ``rows`` and never NULL. ``part``, an integer that follows from a row
    and is the same in all its versions, says which partition it belongs to; a
    table has some thousands at most."""
    spark, schema = rows.sparkSession, rows.schema
    place = f"{root}/{name}_rows/{uuid.uuid4().hex}"
    folders = _folders(spark, root, name)
    touched = [r[0] for r in rows.select(part.cast("int")).distinct().collect()]
    stay = read_partitions(spark, root, name, schema, touched).join(rows.select(*keys), list(keys), "left_anti")
    placed = stay.select(*rows.columns).unionByName(rows).withColumn(PART, part.cast("int"))
    placed.repartition(PART, F.pmod(F.xxhash64(*keys), F.lit(8))).write.partitionBy(PART).parquet(place)
    folders |= {n: f"{place}/{PART}={n}" for n in touched}
    if folders:
        write_next(spark.createDataFrame(list(folders.items()), "part int, folder string").coalesce(1), root, f"{name}_partitions")
