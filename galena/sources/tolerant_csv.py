"""Reading a messy delimited file without losing the good rows.

Quoted fields may hold commas and newlines. Records are found in all splits of a
file at once (``galena.sources.quoted_csv``) and parsed one by one. The parser keeps
the raw text of records whose field count differs from the columns; their fields are counted
there: short records are rejected, long ones truncated, blank lines skipped. A
header line is recognised by its first field. Empty fields, quoted or not, are
empty strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galena.sources.quoted_csv import read_records


def field_count(record: Column) -> Column:
    """Fields of a raw record: separators outside quotes, plus one."""
    bare = F.regexp_replace(record, '"[^"]*"', "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1


def read_csv_tolerant(spark: SparkSession, path: str, columns: list[str],
                      encoding: str = "ISO-8859-1",
                      header_first_field: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows with ``columns``, rejects with the raw record and reason)."""
    names = [f"_f{i}" for i in range(len(columns))]
    schema = ", ".join(f"{n} string" for n in [*names, "_raw"])
    options = {"escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_raw", "multiLine": "true"}
    found = read_records(spark, path, encoding).where(F.trim(F.regexp_replace("record", r"[\r\n]", "")) != "")
    records = found.select(F.from_csv("record", schema, options).alias("r")).select("r.*")
    header = F.col("_f0").eqNullSafe(F.lit(header_first_field)) if header_first_field else F.lit(False)
    blank = F.coalesce(F.trim(F.regexp_replace("_raw", r"[\r\n]", "")) == "", F.lit(False))
    fields = F.when(F.col("_raw").isNull(), len(columns)).otherwise(field_count(F.col("_raw")))
    body = records.filter(~blank & ~header).withColumn("_n", fields)
    rows = body.filter(F.col("_n") >= len(columns)).select(
        *[F.coalesce(n, F.lit("")).alias(c) for n, c in zip(names, columns)])
    rejects = body.filter(F.col("_n") < len(columns)).select(
        F.regexp_replace("_raw", r"[\r\n]+$", "").alias("raw"), F.col("_n").alias("field_count"),
        F.lit(f"fewer than {len(columns)} fields").alias("reason"))
    return rows, rejects
