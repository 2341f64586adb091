"""The customer and product reports on made-up sales with results worked out by
hand: an undated line, a zero quantity, and lines with unknown keys."""

import datetime as dt

import pytest

from galena.plans import warehouse
from galena.sources.tables import SCHEMAS

D = dt.date
LINES = [("SO1", 7, 1, D(2021, 1, 31), 100, 2), ("SO1", 8, 1, D(2021, 1, 31), 50, 1), ("SO2", 7, 1, D(2022, 2, 1), 6000, 0),
         ("SO3", 7, 2, D(2023, 5, 5), 10, 3), ("SO4", 9, 99, D(2023, 6, 1), 7, 1), ("SO5", 7, 1, None, 500, 1),
         ("SO6", 9, 98, D(2023, 6, 2), 5, 5)]


@pytest.fixture(scope="module")
def sales(spark):
    return spark.createDataFrame([(o, p, c, day, None, None, amount, n, 1) for o, p, c, day, amount, n in LINES], SCHEMAS["fact_sales"])


@pytest.mark.parametrize("as_view", [False, True])
def test_customer_report(spark, sales, as_view):
    customers = spark.createDataFrame([
        (1, 1, "AX1", "Ann", None, None, None, None, D(1980, 12, 31), None), (2, 2, "AX2", "Bo", "Berg", None, None, None, None, None),
        (3, 3, "AX3", "never", "ordered", None, None, None, None, None)], SCHEMAS["dim_customers"])
    got = {r.customer_key: tuple(r)[1:] for r in warehouse.customer_report(sales, customers, "2025-01-01", as_view=as_view).collect()}
    assert got == {
        1: ("AX1", "Ann ", 45, "40-49", "VIP", D(2022, 2, 1), 35, 2, 6150, 3, 2, 13, 3075, 473),
        2: ("AX2", "Bo Berg", None, "50 and above", "New", D(2023, 5, 5), 20, 1, 10, 3, 1, 0, 10, 10),
        None: (None, " ", None, "50 and above", "New", D(2023, 6, 2), 19, 2, 12, 6, 1, 0, 6, 12)}


@pytest.mark.parametrize("as_view", [False, True])
def test_product_report(spark, sales, as_view):
    products = spark.createDataFrame([(7, 7, "P7", "Bike", "B", "Bikes", "Road", "No", 100, None, None)], SCHEMAS["dim_products"])
    got = {r.product_key: tuple(r)[1:] for r in warehouse.product_report(sales, products, "2025-01-01", as_view=as_view).collect()}
    assert got == {
        7: ("Bike", "Bikes", "Road", 100, D(2023, 5, 5), 20, "Low-Performer", 28, 3, 6110, 5, 2, 26.7, 2036, 218),
        None: (None, None, None, None, D(2023, 6, 2), 19, "Low-Performer", 29, 3, 62, 7, 3, 19.3, 20, 2)}


def test_lines_of_customers_are_dealt_out_by_their_number(spark, sales, monkeypatch, capsys):
    monkeypatch.setattr("galena.operators.star.LINES_PER_TASK", 1, raising=False)
    warehouse.customer_report(sales, spark.createDataFrame([], SCHEMAS["dim_customers"])).explain()
    assert capsys.readouterr().out.count(", 7), REPARTITION_BY_NUM") == 2
