"""What the session catalog holds: tables and their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def catalog_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """(catalog, schema, name, type) of every table and view."""
    rows = [(t.catalog, (t.namespace or [None])[0] if t.namespace else None, t.name, t.tableType)
            for t in spark.catalog.listTables(database)]
    return spark.createDataFrame(rows, "catalog string, schema string, name string, type string")


def catalog_columns(spark: SparkSession, table: str,
                    max_lengths: dict[str, int] | None = None) -> DataFrame:
    """(name, type, nullable, max_length) of a table's columns; lengths come
    from the caller's declared widths, as Parquet keeps none."""
    rows = [(c.name, c.dataType, c.nullable, (max_lengths or {}).get(c.name))
            for c in spark.catalog.listColumns(table)]
    return spark.createDataFrame(rows, "name string, type string, nullable boolean, max_length int")
