"""Rates, conversion and the transaction load on made-up responses and
transactions: numeric and text rates, 'n/a', zero, a missing base, an
invalid date, a failed call, a date fetched twice, an unknown customer, a
supplier name under two ids and a supplier without contact."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from galena.plans import finance
from galena.sources.tables import SCHEMAS

T0 = dt.datetime(2022, 1, 2, 8, 0)
RESPONSES = [
    ("2022-01-01", T0, 200, '{"base":"USD","rates":{"EUR":0.5,"GBP":"0.25","JPY":"n/a","CAD":0}}'),
    ("2022-01-02", T0, 200, '{"base":"USD","rates":{"EUR":0.4}}'),
    ("2022-01-02", T0 + dt.timedelta(hours=5), 200, '{"base":"USD","rates":{"EUR":0.8}}'),
    ("2022-01-03", T0, 429, None),
    ("2022-01-04", T0, 200, '{"rates":{"EUR":0.9}}'),
    ("2022-02-30", T0, 200, '{"base":"USD","rates":{"EUR":0.9}}'),
    ("2022-01-05", T0, 200, "not json"),
]
TRANSACTIONS = [
    (1, 10, "Acme", dt.date(2022, 1, 1), decimal.Decimal("10.00"), "EUR"),
    (2, 10, "Acme ", dt.date(2022, 1, 2), decimal.Decimal("8.00"), "EUR"),
    (3, 11, "Bolt", dt.date(2022, 1, 1), decimal.Decimal("4.00"), "GBP"),
    (4, 11, None, dt.date(2022, 1, 1), decimal.Decimal("4.00"), "eur"),
    (5, 99, "Acme", dt.date(2022, 1, 1), decimal.Decimal("1.00"), "EUR"),
    (6, 12, "Cord", None, None, None),
]
CUSTOMERS = [(10, "Ann", "a@x.invalid", None), (11, "Bo", None, "555"), (12, "Cy", None, None)]
SUPPLIERS = [(" 7", "Acme", "Ida", "+1 555"), ("3", "Acme", "Max", "+1 556"),
             ("1O", "Bolt", "Lee", "+1 557"), ("4", "Bolt", "Joy", "+1 558"),
             ("5", "Cord", None, "+1 559"), ("6", "Long", "Pat", "+1 " + "5" * 30)]


@pytest.fixture(scope="module")
def frames(spark):
    r = spark.createDataFrame(RESPONSES, SCHEMAS["fx_responses"])
    t = spark.createDataFrame(TRANSACTIONS, SCHEMAS["fin_transactions"])
    c = spark.createDataFrame(CUSTOMERS, SCHEMAS["fin_customers"])
    s = spark.createDataFrame(SUPPLIERS, SCHEMAS["fin_suppliers"])
    return r, t, c, s


def test_flatten_rates(frames):
    r, *_ = frames
    flat = sorted((x["to_currency"], x["exchange_rate"], x["effective_date"].day)
                  for x in finance.fx_flatten_rates(r).collect())
    assert flat == [("CAD", 0.0, 1), ("EUR", 0.4, 2), ("EUR", 0.5, 1), ("EUR", 0.8, 2),
                    ("GBP", 0.25, 1)]


def test_rates_load_inverts_latest_and_rejects(frames):
    r, *_ = frames
    rates, rejects = finance.fx_rates_load(r)
    got = {(x["from_currency"], x["effective_date"].day): (x["to_currency"], x["exchange_rate"])
           for x in rates.collect()}
    assert got == {("EUR", 1): ("USD", 2.0), ("GBP", 1): ("USD", 4.0), ("EUR", 2): ("USD", 1.25)}
    assert sorted(x["reason"] for x in rejects.collect()) == ["non-numeric rate", "zero rate"]
    latest = finance.fx_latest_response(r)
    assert latest.count() == 6
    assert latest.filter("request_date = '2022-01-02'").first()["fetched_at"].hour == 13


def test_convert_flags_missing_rates(frames):
    r, t, *_ = frames
    rates, _ = finance.fx_rates_load(r)
    got = {x["transaction_id"]: (x["exchange_rate"], x["rate_missing"], x["amount_usd"])
           for x in finance.fx_convert(t, rates).collect()}
    assert got[1] == (2.0, False, 20.0)
    assert got[3] == (4.0, False, 16.0)
    assert got[4] == (1.0, True, 4.0)
    assert got[6] == (1.0, True, None)
    assert len(got) == len(TRANSACTIONS)


def test_load_suppliers(frames):
    *_, s = frames
    ok, bad = finance.load_suppliers(s)
    assert sorted(x["supplier_id"] for x in ok.collect()) == [3, 4, 5, 7]
    assert ok.count() + bad.count() == len(SUPPLIERS)
    reasons = {x["supplier_id"]: x["reason"] for x in bad.collect()}
    assert reasons["1O"].startswith("supplier_id") and reasons["6"].startswith("phone")


def test_enrich_and_missing_suppliers(spark, frames, tmp_path):
    r, t, c, s = frames
    rates, _ = finance.fx_rates_load(r)
    ok, _ = finance.load_suppliers(s)
    enriched = finance.enrich_transactions(t, c, ok, rates, keep_rate=True)
    rows = {x["transaction_id"]: x for x in enriched.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 6]
    assert rows[1]["supplier_contact_name"] == "Max"
    assert rows[2]["supplier_contact_name"] is None
    assert rows[3]["supplier_contact_name"] == "Joy"
    missing = finance.missing_suppliers(enriched)
    assert sorted(x["transaction_id"] for x in missing.collect()) == [2, 4, 6]
    finance.load_transaction_fact(enriched, str(tmp_path / "fact"), str(tmp_path / "missing"))
    lines = spark.read.text(str(tmp_path / "missing")).collect()
    assert len(lines) == 3 and not lines[0]["value"].startswith("transaction_id")


def test_fetch_by_key_keeps_failures(spark):
    dates = spark.createDataFrame([("2022-01-01",), ("2022-01-02",), ("bad",), ("2022-01-01",)],
                                  "rate_date string")

    def fetch(d):
        if d == "bad":
            raise ValueError("invalid date")
        return (200, '{"base":"USD","rates":{}}') if d.endswith("1") else (500, None)

    got = {x["request_date"]: (x["http_status"], x["body"])
           for x in finance.fx_fetch_rates(dates, fetch, concurrency=2).collect()}
    assert got == {"2022-01-01": (200, '{"base":"USD","rates":{}}'), "2022-01-02": (500, None),
                   "bad": (0, None)}


def test_required_dates_and_incremental(frames):
    _, t, *_ = frames
    assert [x[0] for x in finance.fx_required_dates(t).collect()] == ["2022-01-01", "2022-01-02"]
    new = finance.incremental_load_transactions(t, t.filter(F.col("transaction_id") <= 3))
    assert sorted(x["transaction_id"] for x in new.collect()) == [4, 5, 6]


def test_convert_undated_uses_latest_rate_per_currency(spark, frames):
    r, t, *_ = frames
    as_given = finance.fx_flatten_rates(finance.fx_latest_response(r)).filter("exchange_rate != 0")
    got = {x["transaction_id"]: (x["exchange_rate"], x["rate_missing"])
           for x in finance.fx_convert_undated(t, as_given).collect()}
    assert got[1] == (0.8, False) and got[2] == (0.8, False)
    assert got[3] == (0.25, False) and got[4] == (1.0, True)


def test_daily_run_goes_on_after_a_failed_call(spark, tmp_path):
    def fetch(day):
        return (200, RESPONSES[0][3]) if day == "2022-01-01" else (500, '{"base":"USD","rates":{"EUR":1}}')

    tables = (spark.createDataFrame(rows, SCHEMAS[name]) for rows, name in [
        (TRANSACTIONS, "fin_transactions"), (CUSTOMERS, "fin_customers"), (SUPPLIERS, "fin_suppliers")])
    tables = list(tables)
    for _ in range(2):
        out = finance.finance_daily_run(*tables, fetch, str(tmp_path / "warehouse"))
        assert {r[0]: tuple(r)[1:] for r in out.collect()} == {
            dt.date(2022, 1, 1): (2, 3, 1, 1, 40.0),
            dt.date(2022, 1, 2): (0, 1, 1, 1, 8.0),
            None: (0, 1, 1, 1, None)}
    failed = spark.read.parquet(str(tmp_path / "warehouse" / "failed_calls" / "v2")).collect()
    assert [(r["request_date"], r["http_status"]) for r in failed] == [("2022-01-02", 500)]
