"""Relational databases over JDBC.

Reads are split into ``num_partitions`` range queries on a numeric
``partition_column`` so the copy is parallel; a pushed-down ``query`` lets
the database do a join or ``DISTINCT`` first. Writes batch their inserts.
The JDBC driver jar must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str | None = None,
              query: str | None = None, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batch_size: int = 10000) -> None:
    """Append (or, with ``mode='overwrite'``, truncate and reload) a table."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).mode(mode))
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
