"""Named databases whose tables are Parquet folders and whose views are stored
as SQL, so that every session on the same catalogue sees them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def quoted(*parts: str) -> str:
    """A name of one or more parts as SQL writes it, whatever its characters."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def _stored(spark: SparkSession, database: str) -> list:
    """Tables and views kept in ``database``; the session's own views are left out."""
    return [t for t in spark.catalog.listTables(quoted(database)) if not t.isTemporary]


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE {quoted(database)} LOCATION :location", args={"location": location})


def drop_database(spark: SparkSession, database: str, unused_folder: str) -> None:
    """Drop ``database`` with all its views and tables, if it exists, and keep
    every file.

    Catalogues delete a database's folder when it is dropped. So it is first
    pointed at ``unused_folder``, where nothing may lie yet. A managed table
    would lose its files, so a database with one raises ValueError and stays
    as it is.
    """
    from galena.sources.versioned import is_folder

    if not spark.catalog.databaseExists(quoted(database)):
        return
    stored = _stored(spark, database)
    managed = [t.name for t in stored if t.tableType == "MANAGED"]
    if managed:
        raise ValueError(f"{database} has managed tables, whose files would be deleted: {', '.join(managed)}")
    if is_folder(spark, unused_folder):
        raise ValueError(f"{unused_folder} is in use")
    for t in sorted(stored, key=lambda t: t.tableType != "VIEW"):
        spark.sql(f"DROP {'VIEW' if t.tableType == 'VIEW' else 'TABLE'} {quoted(database, t.name)}")
    spark.sql(f"ALTER DATABASE {quoted(database)} SET LOCATION '{_literal(unused_folder)}'")
    spark.sql(f"DROP DATABASE {quoted(database)}")


def _literal(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def add_table(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Register the Parquet folder ``path`` as a table that doesn't own its files."""
    spark.catalog.createTable(quoted(database, table), path=path, source="parquet")


def publish_views(spark: SparkSession, database: str, views: Mapping[str, str]) -> None:
    """Store each view of ``views`` (name to SQL, in an order in which a view
    comes after those that it reads), replacing one of the same name. ``{db}``
    in the SQL stands for the database."""
    for name, sql in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {quoted(database, name)} AS {sql.format(db=quoted(database))}")


def database_columns(spark: SparkSession, database: str) -> DataFrame:
    """One row per column of each table and view in ``database``: table_name,
    table_type ('BASE TABLE' or 'VIEW'), column_name and data_type."""
    rows = [(t.name, "VIEW" if t.tableType == "VIEW" else "BASE TABLE", c.name, c.dataType)
            for t in _stored(spark, database) for c in spark.catalog.listColumns(quoted(database, t.name))]
    return spark.createDataFrame(rows, "table_name string, table_type string, column_name string, data_type string")
