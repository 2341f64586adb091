"""Lines of text files with their place in the file."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galena.operators.sequence import number_rows


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name``, ``line_number`` from 1 and ``line`` of every file below
    ``path``. Large files are read by several tasks: a line's place follows from
    where its split starts in the file and its order inside the split."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"))
    return number_rows(lines, [F.col("start"), F.col("at")], ["file"], "line_number").select("file_name", "line_number", "line")


def side_by_side(lines: DataFrame, files: Mapping[str, str], archive: str = "delivery_id") -> DataFrame:
    """Line n of several files in one row, with its ``line_position`` n: one row
    per archive and n, up to its longest file. ``files`` maps new columns to file
    names; other files are ignored, shorter ones give NULL. Lines are taken in the
    order of ``line_number``, in which gaps mean nothing, and equal lines stay
    apart."""
    wanted = lines.where(F.col("file_name").isin(*files.values())).select(archive, "file_name", "line_number", "line")
    placed = number_rows(wanted, [F.col("line_number")], [archive, "file_name"], "line_position")
    return placed.groupBy(archive, "line_position").agg(*(
        F.max(F.when(F.col("file_name") == name, F.col("line"))).alias(column) for column, name in files.items()))
