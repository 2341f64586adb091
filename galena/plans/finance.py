"""Financial warehouse: exchange rates, currency conversion and the
transaction fact load.

The flow: distinct transaction dates are the dates to fetch; each fetched
daily response (base USD, a JSON object of quoted currencies) is flattened
to rates, the latest response per date wins, rates are inverted into USD,
transactions are converted with the rate of their currency and date (a
missing rate counts as 1 and is flagged), joined to customer details, and
given supplier contact details by supplier name. Rows without a supplier
contact are copied to a header-less CSV file for follow-up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galena.functions.calendar import iso_date_text, parse_iso_date
from galena.operators.lookup import lookup_first
from galena.operators.maintenance import incremental_load, latest_per_key
from galena.operators.sizing import materialize
from galena.sources.files import read_csv, write_csv
from galena.sources.partitioned import upsert_rows
from galena.sources.versioned import job_table, next_path, write_next
from galena.sources.tables import Tables

RESPONSE_SCHEMA = "base string, rates map<string, string>"
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

TRANSACTION_COLUMNS = ["transaction_id", "customer_id", "supplier_name",
                       "transaction_date", "amount", "currency"]


def fx_required_dates(transactions: DataFrame) -> DataFrame:
    """Distinct non-NULL transaction dates as ISO text, ascending."""
    return (transactions.filter(F.col("transaction_date").isNotNull())
            .select(iso_date_text("transaction_date").alias("rate_date"))
            .distinct().orderBy("rate_date"))


def fx_flatten_rates(responses: DataFrame) -> DataFrame:
    """One row per (base, quoted currency) entry of each response body.

    The requested date stamps the rates. Bodies that are NULL, not JSON or
    without a non-empty base give nothing, as do invalid request dates and
    entries whose value is NULL or not numeric; zero rates stay.
    """
    parsed = responses.select(
        parse_iso_date("request_date").alias("effective_date"),
        F.from_json("body", RESPONSE_SCHEMA).alias("r"))
    # The validity test sits inside the generator, so the body is parsed once
    # per row rather than again in a pushed-down filter.
    valid = (F.col("effective_date").isNotNull() & F.col("r.base").isNotNull()
             & (F.col("r.base") != ""))
    entries = parsed.select("effective_date", F.col("r.base").alias("from_currency"),
                            F.explode(F.when(valid, F.col("r.rates"))).alias("to_currency", "raw"))
    raw = F.trim(F.col("raw"))
    return (entries.filter(raw.rlike(NUMERIC_TEXT))
            .select("from_currency", "to_currency",
                    raw.try_cast("double").alias("exchange_rate"), "effective_date"))


def fx_latest_response(responses: DataFrame) -> DataFrame:
    """Per request date, the most recently fetched response (any status)."""
    return latest_per_key(responses, ["request_date"], "fetched_at")


def fx_rates_load(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rates into USD from the latest response per date: quoted currency to
    base at ``1 / rate``. Returns (rates, rejects); zero rates are rejected,
    non-numeric entries reported with their raw text."""
    latest = fx_latest_response(responses)
    flat = fx_flatten_rates(latest)
    rates = flat.filter(F.col("exchange_rate") != 0).select(
        F.col("to_currency").alias("from_currency"),
        F.col("from_currency").alias("to_currency"),
        (F.lit(1.0) / F.col("exchange_rate")).alias("exchange_rate"),
        "effective_date")
    zero = flat.filter(F.col("exchange_rate") == 0).select(
        "from_currency", "to_currency", F.col("exchange_rate").cast("string").alias("raw"),
        "effective_date", F.lit("zero rate").alias("reason"))
    parsed = latest.select(parse_iso_date("request_date").alias("effective_date"),
                           F.from_json("body", RESPONSE_SCHEMA).alias("r"))
    bad = (parsed.filter(F.col("effective_date").isNotNull() & (F.col("r.base") != ""))
           .select("effective_date", F.col("r.base").alias("from_currency"),
                   F.explode("r.rates").alias("to_currency", "raw"))
           .filter(F.col("raw").isNull() | ~F.trim(F.col("raw")).rlike(NUMERIC_TEXT))
           .select("from_currency", "to_currency", "raw", "effective_date",
                   F.lit("non-numeric rate").alias("reason")))
    return rates, zero.unionByName(bad)


def fx_convert(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Each transaction with the rate of its currency and date (exact match),
    1.0 and ``rate_missing`` when there is none, and ``amount_usd``."""
    keyed = latest_per_key(rates, ["from_currency", "effective_date"], "to_currency")
    r = keyed.select(F.col("from_currency").alias("_cur"), F.col("effective_date").alias("_day"),
                     F.col("exchange_rate").alias("_rate"))
    joined = transactions.join(
        r, (F.col("currency") == F.col("_cur")) & (F.col("transaction_date") == F.col("_day")),
        "left")
    return joined.select(
        *TRANSACTION_COLUMNS,
        F.coalesce(F.col("_rate"), F.lit(1.0)).alias("exchange_rate"),
        F.col("_rate").isNull().alias("rate_missing"),
        (F.col("amount").cast("double") * F.coalesce(F.col("_rate"), F.lit(1.0))).alias("amount_usd"))


def first_response(responses: DataFrame) -> DataFrame:
    """Per request date, the response that was fetched first."""
    others = [c for c in responses.columns if c not in ("request_date", "fetched_at")]
    return responses.groupBy("request_date").agg(F.min(F.struct("fetched_at", *others)).alias("r")).select("request_date", "r.*")


def changed_rates(responses: DataFrame) -> DataFrame:
    """Currencies and days whose rate into USD differs between the first and the
    last response for the day: ``rate_before`` and ``rate_after``, NULL where a
    response has none."""
    rates = [latest_per_key(fx_rates_load(r)[0], ["from_currency", "effective_date"], "to_currency").select(
        "from_currency", "effective_date", F.col("exchange_rate").alias(name))
        for r, name in ((first_response(responses), "rate_before"), (responses, "rate_after"))]
    both = rates[0].join(rates[1], ["from_currency", "effective_date"], "full")
    return both.where("NOT rate_before <=> rate_after")


def fx_restatement(transactions: DataFrame, responses: DataFrame) -> DataFrame:
    """The transactions whose conversion changed when rates were fetched again,
    with rates and amounts before and after. A rate that is missing counts as 1."""
    rates = changed_rates(responses)
    found = transactions.join(rates, (F.col("currency") == F.col("from_currency"))
                              & (F.col("transaction_date") == F.col("effective_date")))
    before, after = (F.coalesce(c, F.lit(1.0)) for c in ("rate_before", "rate_after"))
    amount = F.col("amount").cast("double")
    return found.select("transaction_id", "transaction_date", "currency", "amount", before.alias("rate_before"),
                        after.alias("rate_after"), (amount * before).alias("amount_usd_before"), (amount * after).alias("amount_usd_after"),
                        F.col("rate_after").isNull().alias("rate_missing"))


def restate(transactions: DataFrame, responses: DataFrame, root: str) -> DataFrame:
    """Bring the converted transactions below ``root`` up to date with rates that were
    fetched again, and return what changed. Only months with a changed transaction
    are rewritten."""
    changes = materialize(fx_restatement(transactions, responses))
    restated = transactions.join(changes.select("transaction_id", "rate_after", "rate_missing", "amount_usd_after"), "transaction_id") \
        .withColumnsRenamed({"rate_after": "exchange_rate", "amount_usd_after": "amount_usd"})
    upsert_rows(restated, root, "converted", ["transaction_id"], transaction_month())
    return changes.drop("rate_missing")


def transaction_month() -> Column:
    """Months since year 0, 0 without a date."""
    return F.coalesce(F.year("transaction_date") * 12 + F.month("transaction_date") - 1, F.lit(0))


def fx_convert_undated(transactions: DataFrame, rates_as_given: DataFrame) -> DataFrame:
    """The older conversion: rates kept as the service gives them (base to
    quoted currency) and matched on the quoted currency alone, taking the
    most recent day's rate; ``amount_usd = amount * rate``."""
    latest = latest_per_key(rates_as_given, ["to_currency"], "effective_date")
    r = latest.select(F.col("to_currency").alias("_cur"), F.col("exchange_rate").alias("_rate"))
    joined = transactions.join(r, F.col("currency") == F.col("_cur"), "left")
    return joined.select(
        *TRANSACTION_COLUMNS,
        F.coalesce(F.col("_rate"), F.lit(1.0)).alias("exchange_rate"),
        F.col("_rate").isNull().alias("rate_missing"),
        (F.col("amount").cast("double") * F.coalesce(F.col("_rate"), F.lit(1.0))).alias("amount_usd"))


def load_suppliers(raw: DataFrame, max_phone: int = 25) -> tuple[DataFrame, DataFrame]:
    """Validate the supplier file: the id, trimmed of spaces, must be an int;
    the phone at most ``max_phone`` characters. Returns (accepted, rejected);
    rejected rows carry the failed rule."""
    sid = F.trim(F.col("supplier_id"))
    as_int = F.when(sid.rlike(r"^[+-]?[0-9]+$"), sid.try_cast("int"))
    phone_ok = F.col("phone").isNull() | (F.char_length("phone") <= max_phone)
    checked = raw.withColumns({"_id": as_int, "_phone_ok": phone_ok})
    accepted = checked.filter(F.col("_id").isNotNull() & F.col("_phone_ok")).select(
        F.col("_id").alias("supplier_id"), "supplier_name", "contact_name", "phone")
    rejected = checked.filter(F.col("_id").isNull() | ~F.col("_phone_ok")).select(
        "supplier_id", "supplier_name", "contact_name", "phone",
        F.when(F.col("_id").isNull(), "supplier_id is not an integer")
        .otherwise(F.concat(F.lit("phone longer than "), F.lit(str(max_phone))))
        .alias("reason"))
    return accepted, rejected


def enrich_transactions(transactions: DataFrame, customers: DataFrame,
                        suppliers: DataFrame, rates: DataFrame,
                        keep_rate: bool = False) -> DataFrame:
    """Transactions of known customers with customer details, USD amount and
    supplier contact by exact supplier name (smallest id when a name repeats;
    no match keeps the row with NULL contact)."""
    cust = customers.select("customer_id", "customer_name",
                            F.col("email").alias("customer_email"),
                            F.col("phone").alias("customer_phone"))
    with_customer = fx_convert(transactions, rates).join(cust, "customer_id")
    supplier_ref = suppliers.select(
        F.col("supplier_name").alias("_s_name"), F.col("supplier_id").alias("_s_id"),
        F.col("contact_name").alias("supplier_contact_name"),
        F.col("phone").alias("supplier_phone"))
    enriched = lookup_first(with_customer, supplier_ref, F.col("supplier_name"), "_s_name",
                            "_s_id", ["supplier_contact_name", "supplier_phone"])
    cols = [*TRANSACTION_COLUMNS, "customer_name", "customer_email", "customer_phone",
            "amount_usd", "rate_missing", "supplier_contact_name", "supplier_phone"]
    if keep_rate:
        cols.append("exchange_rate")
    return enriched.select(*cols)


MISSING_SUPPLIER_COLUMNS = [*TRANSACTION_COLUMNS, "customer_name", "customer_email",
                            "customer_phone", "amount_usd", "supplier_contact_name",
                            "supplier_phone", "exchange_rate"]


def missing_suppliers(enriched_with_rate: DataFrame) -> DataFrame:
    """Enriched rows without a supplier contact, with the applied rate."""
    return (enriched_with_rate.filter(F.col("supplier_contact_name").isNull())
            .select(*MISSING_SUPPLIER_COLUMNS))


def load_transaction_fact(enriched_with_rate: DataFrame, fact_path: str,
                          missing_path: str) -> None:
    """Replace the fact table and copy missing-supplier rows to a header-less
    CSV folder. The enriched rows are written once and both outputs read
    from the written fact, so they agree even if tasks are retried."""
    enriched_with_rate.write.mode("errorifexists").parquet(fact_path)
    written = enriched_with_rate.sparkSession.read.parquet(fact_path)
    write_csv(missing_suppliers(written), missing_path, header=False)


# --------------------------------------------------------------- rate fetch

def fx_fetch_rates(dates: DataFrame, fetch: Callable[[str], tuple[int, str | None]],
                   concurrency: int = 10) -> DataFrame:
    """Fetch one response per requested date. ``dates`` has ``rate_date``;
    ``fetch`` maps a date text to (http status, body or None) and must not
    raise. At most ``concurrency`` tasks call the service at once; the
    result should be written before use so a retried task does not call
    again for a committed result."""
    from galena.sources.fetch import fetch_by_key

    return fetch_by_key(dates, "rate_date", fetch, concurrency).select(
        F.col("rate_date").alias("request_date"), "fetched_at", "http_status", "body")


def finance_daily_run(transactions: DataFrame, customers: DataFrame, supplier_file: DataFrame,
                      fetch: Callable[[str], tuple[int, str | None]],
                      warehouse: str) -> DataFrame:
    """The daily run: fetch an answer per transaction date, reload the rates
    and the suppliers, then load the fact table.

    Every table is written below ``warehouse`` as its next version. A failed
    call (no body, or a status from 400 to 599) is kept in ``failed_calls``;
    its date's transactions load with the rate missing. Returns, per
    transaction date (NULL included), the rates loaded, the fact rows, those
    without a rate or a supplier contact, and their total in USD."""
    spark = transactions.sparkSession
    answers = write_next(fx_fetch_rates(fx_required_dates(transactions), fetch), warehouse,
                         "fx_answers")
    failed = F.col("body").isNull() | F.coalesce(F.col("http_status").between(400, 599),
                                                 F.lit(False))
    write_next(answers.filter(failed), warehouse, "failed_calls")
    new_rates, rate_rejects = fx_rates_load(answers.filter(~failed))
    write_next(rate_rejects, warehouse, "rate_rejects")
    rates = write_next(new_rates, warehouse, "exchange_rates")
    accepted, supplier_rejects = load_suppliers(supplier_file)
    write_next(supplier_rejects, warehouse, "supplier_rejects")
    suppliers = write_next(accepted, warehouse, "suppliers")
    fact_path = next_path(spark, warehouse, "fact_transactions")
    load_transaction_fact(
        enrich_transactions(transactions, customers, suppliers, rates, keep_rate=True),
        fact_path, next_path(spark, warehouse, "missing_suppliers"))
    return daily_outcome(transactions, rates, spark.read.parquet(fact_path))


def daily_outcome(transactions: DataFrame, rates: DataFrame, fact: DataFrame) -> DataFrame:
    """What a daily run loaded for each transaction date; dates without any
    fact row count zero."""
    rates_per_day = rates.groupBy(F.col("effective_date").alias("_day")).agg(
        F.count(F.lit(1)).alias("rates_loaded"))
    facts_per_day = fact.groupBy(F.col("transaction_date").alias("_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if("rate_missing").alias("rates_missing"),
        F.count_if(F.col("supplier_contact_name").isNull()).alias("suppliers_missing"),
        F.sum("amount_usd").alias("amount_usd"))
    days = transactions.select("transaction_date").distinct()
    joined = (days.join(rates_per_day, F.col("transaction_date") == F.col("_day"), "left")
              .join(facts_per_day, F.col("transaction_date").eqNullSafe(F.col("_date")), "left"))
    counts = ["rates_loaded", "transactions", "rates_missing", "suppliers_missing"]
    return joined.select("transaction_date",
                         *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                         "amount_usd")


# ------------------------------------------------------------------ the jobs

def _t(spark, root):
    return Tables(spark, root)


def _rates(t: Tables) -> DataFrame:
    return fx_rates_load(t.fx_responses)[0]


def fx_required_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return fx_required_dates(_t(spark, root).fin_transactions)


def fx_flatten_rates_job(spark, root):
    return fx_flatten_rates(_t(spark, root).fx_responses)


def fx_latest_response_job(spark, root):
    """The response store replaced by its latest version per date."""
    return job_table(spark, "fx_latest_response", root, "fx_responses",
                     fx_latest_response(_t(spark, root).fx_responses))


def fx_rates_load_job(spark, root):
    """The rates table reloaded (a new version), rejects written beside it."""
    rates, rejects = fx_rates_load(_t(spark, root).fx_responses)
    job_table(spark, "fx_rates_load", root, "rate_rejects", rejects)
    return job_table(spark, "fx_rates_load", root, "exchange_rates", rates)


def fx_convert_job(spark, root):
    t = _t(spark, root)
    return fx_convert(t.fin_transactions, _rates(t))


def fx_restatement_job(spark, root):
    """All transactions converted with the first rates of each day and stored by
    month, then restated with the last ones."""
    from galena.session import run_folder

    t, folder = _t(spark, root), run_folder(spark, "fx_restatement", root)
    before = fx_convert(t.fin_transactions, fx_rates_load(first_response(t.fx_responses))[0])
    upsert_rows(before, folder, "converted", ["transaction_id"], transaction_month())
    return restate(t.fin_transactions, t.fx_responses, folder)


def fx_convert_undated_job(spark, root):
    t = _t(spark, root)
    as_given = fx_flatten_rates(fx_latest_response(t.fx_responses)).filter(
        F.col("exchange_rate") != 0)
    return fx_convert_undated(t.fin_transactions, as_given)


def load_suppliers_job(spark, root):
    """The supplier table replaced (a new version); rejected rows kept with
    the failed rule."""
    accepted, rejected = load_suppliers(_t(spark, root).fin_suppliers)
    job_table(spark, "load_suppliers", root, "supplier_rejects", rejected)
    return job_table(spark, "load_suppliers", root, "suppliers", accepted)


def _enriched(t: Tables) -> DataFrame:
    return enrich_transactions(t.fin_transactions, t.fin_customers, load_suppliers(t.fin_suppliers)[0],
                               _rates(t), keep_rate=True)


def enrich_transactions_job(spark, root):
    """The fact load: the table written as its next version, missing-supplier
    rows copied to a header-less CSV folder."""
    from galena.session import job_folder

    folder = job_folder(spark, "transaction_fact_load", root)
    fact_path = next_path(spark, folder, "fact")
    load_transaction_fact(_enriched(Tables(spark, root)), fact_path, next_path(spark, folder, "missing_suppliers"))
    return spark.read.parquet(fact_path).drop("exchange_rate")


def missing_suppliers_job(spark, root):
    """The missing-supplier file as written (header-less CSV), read back with
    its columns. Only these rows are written; the fact table stays as it is."""
    from galena.session import job_folder

    csv_path = next_path(spark, job_folder(spark, "missing_suppliers", root), "file")
    write_csv(missing_suppliers(_enriched(Tables(spark, root))), csv_path, header=False)
    schema = ("transaction_id bigint, customer_id bigint, supplier_name string, "
              "transaction_date date, amount decimal(10,2), currency string, "
              "customer_name string, customer_email string, customer_phone string, "
              "amount_usd double, supplier_contact_name string, supplier_phone string, "
              "exchange_rate double")
    return read_csv(spark, csv_path, schema, header=False)


def incremental_load_transactions(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source transactions above the target's highest id."""
    return incremental_load(source, target, "transaction_id")


def fx_rate_rejects_job(spark, root):
    """Zero and non-numeric rates of the latest responses, with the reason."""
    return fx_rates_load(_t(spark, root).fx_responses)[1]


def supplier_rejects_job(spark, root):
    """Supplier rows failing validation, with the failed rule."""
    return load_suppliers(_t(spark, root).fin_suppliers)[1]
