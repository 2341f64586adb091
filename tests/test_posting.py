"""Runs over a ledger, on made-up transactions and rates."""

import datetime as dt
import decimal

import pytest

from galena.plans import posting
from galena.sources.tables import SCHEMAS

DAY = dt.date(2022, 1, 1)
RATES = "from_currency string, to_currency string, exchange_rate double, effective_date date"


def transactions(spark, *rows):
    return spark.createDataFrame([(i, customer, "Acme", day, amount and decimal.Decimal(amount), currency)
                                  for i, customer, day, amount, currency in rows], SCHEMAS["fin_transactions"])


def customers(spark, *ids):
    return spark.createDataFrame([(i, "Ann", None, None) for i in ids], SCHEMAS["fin_customers"])


def rates(spark, *currencies):
    return spark.createDataFrame([(c, "USD", 2.0, DAY) for c in currencies], RATES)


def state(spark, root):
    return {r.transaction_id: (r.amount_usd, r.reason, r.run) for r in posting.ledger(spark, root).collect()}


def test_held_transactions_are_posted_once_their_data_arrive(spark, scratch_dir):
    first = transactions(spark, (1, 10, DAY, "5.00", "EUR"), (2, 10, DAY, "5.00", "GBP"), (3, 11, DAY, "1.00", "USD"),
                         (4, 10, DAY, None, "EUR"), (5, 10, None, "1.00", "USD"), (6, None, DAY, "1.00", None))
    assert posting.post_transactions(first, customers(spark, 10), rates(spark, "EUR"), scratch_dir) == 1
    assert state(spark, scratch_dir) == {
        1: (10.0, None, 1), 2: (None, "no rate", 1), 3: (None, "unknown customer", 1), 4: (None, "no amount", 1),
        5: (None, "no date", 1), 6: (None, "unknown customer", 1)}

    second = first.union(transactions(spark, (7, 10, DAY, "2.00", "GBP")))
    posting.post_transactions(second, customers(spark, 10, 11), rates(spark, "EUR", "GBP"), scratch_dir)
    assert state(spark, scratch_dir) == {
        1: (10.0, None, 1), 2: (10.0, None, 2), 3: (1.0, None, 2), 4: (None, "no amount", 2),
        5: (None, "no date", 2), 6: (None, "unknown customer", 2), 7: (4.0, None, 2)}


def test_a_run_without_news_changes_no_amount(spark, scratch_dir):
    rows = transactions(spark, (1, 10, DAY, "5.00", "USD"), (2, 10, DAY, "5.00", "GBP"))
    for _ in range(3):
        posting.post_transactions(rows, customers(spark, 10), rates(spark, "EUR"), scratch_dir)
    assert state(spark, scratch_dir) == {1: (5.0, None, 1), 2: (None, "no rate", 3)}


def test_a_run_that_stops_halfway_leaves_no_trace(spark, scratch_dir, monkeypatch):
    rows = transactions(spark, (1, 10, DAY, "5.00", "USD"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr("galena.streaming.batches.write_next", stop)
        with pytest.raises(RuntimeError):
            posting.post_transactions(rows, customers(spark, 10), rates(spark), scratch_dir)
    assert state(spark, scratch_dir) == {}
    posting.post_transactions(rows, customers(spark, 10), rates(spark), scratch_dir)
    assert state(spark, scratch_dir) == {1: (5.0, None, 1)}


def test_an_empty_table_gives_an_empty_ledger(spark, scratch_dir):
    posting.post_transactions(transactions(spark), customers(spark), rates(spark), scratch_dir)
    assert state(spark, scratch_dir) == {}
