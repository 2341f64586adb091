"""Watching loaded data for changes that no single row shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galena.plans.lessons import aggregate_numeric
from galena.sources.tables import Tables


def monthly_drift(rows: DataFrame, date_column: str) -> DataFrame:
    """The mean of every numeric column of ``rows`` for each month, beside that of the
    month before and the change in percent. A price list loaded in the wrong currency
    or a column shifted by one shows here as a jump. Columns named ``..._key`` are left
    out, and so are rows without a date. The month before is NULL where it has no rows."""
    month = F.year(date_column) * 12 + F.month(date_column) - 1
    measures = rows.select(month.alias("month"), *(c for c in rows.columns if not c.endswith("_key") and c != "month"))
    means = aggregate_numeric(measures, "month", "mean")
    columns = [F.col(c).cast("double").alias(c) for c in means.columns if c != "month"]
    listed = means.select("month", *columns).unpivot("month", means.columns[1:], "measure", "mean")
    before = listed.select((F.col("month") + 1).alias("month"), "measure", F.col("mean").alias("mean_before"))
    return listed.join(before, ["month", "measure"], "left").select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"), "measure", "mean", "mean_before",
        (F.try_divide(F.col("mean"), F.col("mean_before")) * 100 - 100).alias("change_percent"))


def sales_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly drift of the sales lines' amounts, quantities and prices."""
    return monthly_drift(Tables(spark, root).fact_sales, "order_date")
