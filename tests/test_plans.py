"""Plan shapes that keep jobs scalable: no window over one partition unless
a per-partition limit bounds its input or the rows are bounded by the
calendar, no Python evaluation outside the co-purchase accumulation, and
filters and column pruning that reach the Parquet scan."""

import os

import pytest

from galena.plans import catalog, warehouse
from tests.conftest import data_dir
# Windows over one partition whose input is bounded by the calendar (years)
# or by four quarters.
CALENDAR_BOUNDED = {"cumulative_sales", "quarterly_top_products"}
PYTHON_ALLOWED = set()


def executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan()


def nodes(plan):
    """Every physical operator, descending into adaptive query stages."""
    name = plan.nodeName()
    if name.startswith("AdaptiveSparkPlan"):
        yield from nodes(plan.executedPlan())
        return
    if "QueryStage" in name:
        yield from nodes(plan.plan())
        return
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from nodes(children.apply(i))


def test_filters_and_columns_reach_the_scan(spark):
    root = os.path.join(data_dir(), "sf0.001")
    df = warehouse.customer_spend_lookup(
        spark.read.parquet(f"{root}/fact_sales.parquet"), customer_key=7)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(customer_key), EqualTo(customer_key,7)]" in plan
    assert "ReadSchema: struct<customer_key:bigint,sales_amount:int>" in plan
