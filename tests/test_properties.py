"""Property tests: calendar-boundary differences against Python date
arithmetic, the ctime text round trip, truncating division and half-even
rounding against Python, on generated values."""

import datetime as dt
import decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from galena.functions.arithmetic import int_div, round_half_even
from galena.functions.calendar import format_ctime, month_boundaries, parse_ctime

DATES = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31))
TIMES = st.datetimes(min_value=dt.datetime(1970, 1, 1), max_value=dt.datetime(2099, 12, 31))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(DATES, DATES), min_size=1, max_size=50))
def test_month_boundaries_match_python(spark, pairs):
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r[0] for r in df.select(month_boundaries("a", "b")).collect()]
    assert got == [12 * (b.year - a.year) + b.month - a.month for a, b in pairs]


@settings(max_examples=5, deadline=None)
@given(st.lists(TIMES, min_size=1, max_size=50))
def test_ctime_round_trip(spark, stamps):
    stamps = [t.replace(microsecond=0) for t in stamps]
    df = spark.createDataFrame([(t,) for t in stamps], "ts timestamp_ntz")
    rows = df.select(format_ctime("ts").alias("text")).select(
        "text", parse_ctime("text").alias("back")).collect()
    assert [r["back"] for r in rows] == stamps
    assert [r["text"] for r in rows] == [t.strftime("%a %b %e %H:%M:%S %Y") for t in stamps]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-1000, 1000)),
                min_size=1, max_size=50))
def test_int_div_truncates_like_sql(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(int_div("a", "b")).collect()]
    want = [None if b == 0 else int(decimal.Decimal(a) / decimal.Decimal(b)) for a, b in pairs]
    assert got == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=50))
def test_round_half_even_matches_numpy(spark, values):
    import numpy as np

    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [float(np.rint(v * 100.0) / 100.0) for v in values]
