"""Column functions: calendar boundaries, integer division, rounding, text
cleanup and ctime text."""

import datetime as dt


from galena.functions.arithmetic import int_avg, int_div, integer_text, percent, round_half_even
from galena.functions.calendar import (format_ctime, month_boundaries, parse_ctime,
                                       parse_iso_date, year_boundaries)
from galena.functions.text import (city_label, first_integer, fold_name, split_list,
                                   split_part, strip_ws)


def one(spark, col, data=None, schema="x string"):
    df = spark.createDataFrame(data or [(None,)], schema)
    return [r[0] for r in df.select(col.alias("v")).collect()]


def test_month_boundaries_count_calendar_months(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 31), dt.date(2023, 2, 1)),
                                (dt.date(2022, 12, 31), dt.date(2024, 1, 1)),
                                (dt.date(2023, 5, 5), dt.date(2023, 5, 30)),
                                (None, dt.date(2023, 5, 30))], "a date, b date")
    got = [r[0] for r in df.select(month_boundaries("a", "b")).collect()]
    assert got == [1, 13, 0, None]
    got = [r[0] for r in df.select(year_boundaries("a", "b")).collect()]
    assert got == [0, 2, 0, None]


def test_int_div_truncates_toward_zero_and_guards_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (5, 0), (None, 3)], "a int, b int")
    assert [r[0] for r in df.select(int_div("a", "b")).collect()] == [3, -3, None, None]


def test_int_avg_ignores_nulls(spark):
    df = spark.createDataFrame([(1,), (2,), (None,), (4,)], "x int")
    assert df.agg(int_avg("x")).first()[0] == 2
    empty = spark.createDataFrame([(None,)], "x int")
    assert empty.agg(int_avg("x")).first()[0] is None


def test_percent_zero_divisor_is_null(spark):
    df = spark.createDataFrame([(1.0, 4.0), (1.0, 0.0), (None, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(percent("a", "b")).collect()] == [25.0, None, None]


def test_round_half_even_matches_numpy(spark):
    df = spark.createDataFrame([(1.015,), (2.5,), (0.125,), (1.6708,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [1.01, 2.5, 0.12, 1.67]


def test_integer_text(spark):
    got = one(spark, integer_text("x"), [("12",), (" -3 ",), ("",), ("1.5",), ("n/a",), (None,)])
    assert got == [12, -3, None, None, None, None]


def test_iso_date_is_strict(spark):
    got = one(spark, parse_iso_date("x"), [("2022-02-28",), ("2022-02-30",), ("March 1, 2020",),
                                            (" 2020-01-01",), (None,)])
    assert got == [dt.date(2022, 2, 28), None, None, None, None]


def test_ctime_parse_and_format_round_trip(spark):
    rows = [("Fri Mar  1 00:40:51 2024",), ("Sun Mar 10 23:05:09 2024",),
            ("Thu Feb 30 10:00:00 2024",), ("Mar 1 00:40:51 2024",), ("",), (None,),
            ("Fri Mar  1 24:40:51 2024",), ("Fri mar  1 00:40:51 2024",),
            ("Fri Mar  1 00:40:60 2024",), ("Fri Mar  1 0:40:51 2024",)]
    got = one(spark, parse_ctime("x"), rows)
    assert got[:2] == [dt.datetime(2024, 3, 1, 0, 40, 51), dt.datetime(2024, 3, 10, 23, 5, 9)]
    assert got[2:] == [None] * 8
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 0, 40, 51),)], "ts timestamp_ntz")
    text = df.select(format_ctime("ts")).first()[0]
    assert text == "Fri Mar  1 00:40:51 2024"


def test_text_helpers(spark):
    assert one(spark, strip_ws("x"), [("\t a b \n",)]) == ["a b"]
    assert one(spark, first_integer("x"), [("90 min",), ("2 Seasons",), ("none",)]) == [90, 2, None]
    assert one(spark, split_part("x", ",", 1), [("a,b,c",), ("a",)]) == ["b", None]
    assert one(spark, split_list("x"), [("a, b ,, ,c,",), (None,)]) == [["a", "b", "c"], []]
    addr = [("917 1st St, Dallas, TX 75001",), ("1 Main St, Portland, ME 04101",)]
    assert one(spark, city_label("x"), addr) == ["Dallas  (TX)", "Portland  (ME)"]


def test_fold_name_ignores_case_and_accents(spark):
    df = spark.createDataFrame([("José",), ("jose",), ("JOSE",), ("Josef",)], "x string")
    n = df.groupBy(fold_name("x").alias("k")).count().count()
    assert n == 2
