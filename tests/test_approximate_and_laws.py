"""Approximate queries within their stated error of the exact answers, and
the encoding law of published toll records, on the given tables."""

import os

import pytest
from pyspark.sql import functions as F

from galena.plans import toll, warehouse
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_monthly_customers_within_five_percent(spark, folder):
    root = os.path.join(data_dir(), folder)
    approx = warehouse.approx_monthly_customers_job(spark, root)
    exact = (warehouse.dated(spark.read.parquet(f"{root}/fact_sales.parquet"))
             .groupBy(F.year("order_date").alias("order_year"),
                      F.month("order_date").alias("order_month"))
             .agg(F.count_distinct("customer_key").alias("n")))
    rows = approx.join(exact, ["order_year", "order_month"], "full").collect()
    assert rows and all(r["n"] is not None and r["approx_customers"] is not None for r in rows)
    assert all(abs(r["approx_customers"] - r["n"]) <= 0.05 * r["n"] for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_within_rank_window(spark, folder):
    root = os.path.join(data_dir(), folder)
    values = sorted(r[0] for r in spark.read.parquet(f"{root}/fact_sales.parquet")
                    .filter("sales_amount IS NOT NULL").select("sales_amount").collect())
    n = len(values)
    for r in warehouse.approx_sales_quantiles_job(spark, root).collect():
        lo, hi = r["quantile"] * n - 0.01 * n, r["quantile"] * n + 0.01 * n
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert any(lo <= k <= hi for k in ranks), (r, n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_published_records_parse_back(spark, folder):
    root = os.path.join(data_dir(), folder)
    parsed = toll.stream_parse_toll_job(spark, root)
    again = toll.stream.stream_parse_toll(toll.stream_publish_job(spark, root))
    cols = ["msg_offset", "ts", "vehicle_id", "vehicle_type", "plaza_id"]
    assert parsed.select(cols).exceptAll(again.select(cols)).count() == 0
    assert again.select(cols).exceptAll(parsed.select(cols)).count() == 0
