"""Posting transactions to a ledger in US dollars.

Each run takes in the transactions that are new since the last one. What can't be
posted yet, because its customer, amount, date or exchange rate is missing, is held
with the reason and tried again in every later run. A run's cost follows what is new
or held, not the size of the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galena.operators.lookup import conditional_split
from galena.operators.maintenance import incremental_load
from galena.operators.sizing import materialize
from galena.plans.finance import TRANSACTION_COLUMNS, first_response, fx_convert, fx_rates_load
from galena.sources.tables import SCHEMAS, Tables
from galena.streaming.batches import add_batch, read_batches, read_last_batch, versions_of_batches

BASE_CURRENCY = "USD"
ROUTED = f"{SCHEMAS['fin_transactions']}, amount_usd double, reason string, run long"
MARK = "transaction_id long"


def route(due: DataFrame, customers: DataFrame, rates: DataFrame) -> DataFrame:
    """``due`` with ``amount_usd`` and ``reason``: the first thing that keeps a row from
    being posted, NULL where nothing does. Dollars need no rate."""
    known = customers.select(F.col("customer_id").alias("_known")).distinct()
    no_rate = F.col("rate_missing") & ~F.col("currency").eqNullSafe(BASE_CURRENCY)
    reason = (F.when(F.col("_known").isNull(), "unknown customer").when(F.col("amount").isNull(), "no amount")
              .when(F.col("transaction_date").isNull(), "no date").when(no_rate, "no rate"))
    return fx_convert(due, rates).join(known, F.col("customer_id") == F.col("_known"), "left").select(
        *TRANSACTION_COLUMNS, F.when(reason.isNull(), F.col("amount_usd")).alias("amount_usd"), reason.alias("reason"))


def post_transactions(transactions: DataFrame, customers: DataFrame, rates: DataFrame, root: str) -> int:
    """One run over the ledger below ``root``; returns its number, from 1.

    New are the transactions above the highest id of earlier runs. Held ones are tried
    as they were first read. What is posted, what is held and the highest id become
    visible together, so a run that stops halfway leaves no trace and can be repeated.
    Runs on one ledger must follow one another."""
    spark = transactions.sparkSession
    run = max(versions_of_batches(spark, root), default=0) + 1
    seen = read_last_batch(spark, root, "mark", MARK)
    new = incremental_load(transactions, seen, "transaction_id")
    held = read_last_batch(spark, root, "held", ROUTED)
    due = new.select(*TRANSACTION_COLUMNS).unionByName(held.select(*TRANSACTION_COLUMNS))
    routed = materialize(route(due, customers, rates).withColumn("run", F.lit(run).cast("long")))
    posted, held = conditional_split(routed, F.col("reason").isNull())
    mark = routed.select("transaction_id").unionByName(seen).agg(F.max("transaction_id").alias("transaction_id"))
    add_batch(root, run, {"posted": posted, "held": held, "mark": mark})
    return run


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction taken in so far: posted ones with their amount in dollars and
    the run that posted them, held ones with the reason and the last run that tried."""
    return read_batches(spark, root, "posted", ROUTED).unionByName(read_last_batch(spark, root, "held", ROUTED))


def transaction_posting_job(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after two runs: with the rates that were fetched first for each day,
    and again after days were fetched anew."""
    from galena.session import run_folder

    t, folder = Tables(spark, root), run_folder(spark, "transaction_posting", root)
    for responses in (first_response(t.fx_responses), t.fx_responses):
        post_transactions(t.fin_transactions, t.fin_customers, fx_rates_load(responses)[0], folder)
    return ledger(spark, folder)
