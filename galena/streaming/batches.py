"""Several tables fed by one stream and seen together.

The rows of a batch are written for every table before one entry in the batch
list names them. Readers of all tables follow that list, so a stop at any moment
shows a batch in every table or in none. A batch that is replayed after a stop is
found in the list and left alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galena.sources.versioned import versions, write_next

ENTRY = "number long, place string"


def is_listed(spark: SparkSession, root: str, number: int) -> bool:
    return bool(versions(spark, f"{root}/batches", str(number)))


def add_batch(root: str, number: int, tables: Mapping[str, DataFrame]) -> None:
    """Write the rows of batch ``number`` for each table, then list the batch."""
    spark = next(iter(tables.values())).sparkSession
    place = f"{root}/rows/{number}-{uuid.uuid4().hex}"
    for name, rows in tables.items():
        rows.write.parquet(f"{place}/{name}")
    write_next(spark.createDataFrame([(number, place)], ENTRY).coalesce(1), f"{root}/batches", str(number))


def read_batches(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """The rows that all listed batches added to table ``name``."""
    return _read(spark, root, name, schema, versions_of_batches(spark, root))


def read_last_batch(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """The rows that the last listed batch wrote for table ``name``, where each batch
    replaces what the one before it wrote."""
    return _read(spark, root, name, schema, versions_of_batches(spark, root)[-1:])


def _read(spark: SparkSession, root: str, name: str, schema: str, numbers: list[int]) -> DataFrame:
    if not numbers:
        return spark.createDataFrame([], schema)
    entries = spark.read.schema(ENTRY).parquet(*(f"{root}/batches/{n}/v*" for n in numbers))
    places = entries.groupBy("number").agg(F.min("place").alias("place")).collect()
    return spark.read.schema(schema).parquet(*(f"{r.place}/{name}" for r in places))


def versions_of_batches(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the listed batches, ascending."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/batches")
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(path):
        return []
    found = sorted(int(s.getPath().getName()) for s in system.listStatus(path))
    return [n for n in found if is_listed(spark, root, n)]
