"""Monthly drift on made-up rows: a month without rows, a missing date, a column of
missing values and a mean of zero."""

import datetime as dt

from galena.plans.monitoring import monthly_drift


def test_each_measure_meets_the_month_before(spark):
    rows = spark.createDataFrame([
        (dt.date(2021, 12, 5), 7, 10, 0.0, "a"), (dt.date(2021, 12, 9), 8, 20, 0.0, "b"),
        (dt.date(2022, 1, 1), 7, 30, 1.0, None), (dt.date(2022, 3, 1), 7, None, 4.0, "c"), (None, 7, 99, 9.0, "d"),
    ], "sold date, shop_key int, price int, weight double, note string")
    found = {(str(r.month), r.measure): (r["mean"], r.mean_before, r.change_percent) for r in monthly_drift(rows, "sold").collect()}
    assert found == {
        ("2021-12-01", "price"): (15.0, None, None), ("2021-12-01", "weight"): (0.0, None, None),
        ("2022-01-01", "price"): (30.0, 15.0, 100.0), ("2022-01-01", "weight"): (1.0, 0.0, None),
        ("2022-03-01", "price"): (None, None, None), ("2022-03-01", "weight"): (4.0, None, None)}
