"""Warehouse analytics over the gold star schema.

``f`` is ``fact_sales`` (one row per order line), ``c`` is ``dim_customers``
and ``p`` is ``dim_products``. Every report keeps the warehouse's SQL
semantics: integer averages truncate toward zero, month and year differences
count calendar boundaries, a NULL falls into a ``CASE``'s ``ELSE`` band, and
fact lines whose key is missing from a dimension form one NULL group.

Reports are aggregated at fact-key grain before they meet a dimension (see
``galena.operators.star``), so the fact table is never shuffled whole for a
join and a hot customer or product only costs a partial aggregate. Exact
distinct counts deal the lines out by key and counted value first.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galena.functions.arithmetic import int_avg, int_div, percent, round_half_up
from galena.functions.calendar import as_date_literal, month_boundaries, year_boundaries
from galena.operators.maintenance import Rule, broken_rows, count_violations
from galena.operators.ranking import dense_rank_desc, rank_at_most, top_k, with_dense_ranks
from galena.operators.references import Reference, delete_with_dependents
from galena.operators.sequence import number_rows
from galena.operators.sizing import materialize
from galena.operators.star import (Measure, attach, rollup_to_attributes,
                                   rollup_to_keys, rollup_to_rows)
from galena.sources.tables import Tables

AS_OF = "2025-01-01"

# Age bands of the customer report, upper bounds exclusive.
AGE_BANDS = [(20, "Under 20"), (30, "20-29"), (40, "30-39"), (50, "40-49")]
AGE_BAND_ELSE = "50 and above"

# Product cost bands, first match wins: (label, test on cost).
COST_BANDS = [
    ("Below 100", lambda c: c < 100),
    ("100-500", lambda c: (c >= 100) & (c <= 500)),
    ("500-1000", lambda c: (c > 500) & (c <= 1000)),
]
COST_BAND_ELSE = "Above 1000"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session view named ``name`` (a lazy plan, evaluated
    on each read, as a SQL view is)."""
    df.createOrReplaceTempView(name)
    return df


def dated(f: DataFrame) -> DataFrame:
    return f.filter(F.col("order_date").isNotNull())


def age_in_years(birthdate, as_of: str | dt.date) -> Column:
    return year_boundaries(birthdate, as_date_literal(as_of))


def age_group(age: Column) -> Column:
    expr = None
    for upper, label in AGE_BANDS:
        expr = (F.when(age < upper, label) if expr is None else expr.when(age < upper, label))
    return expr.otherwise(AGE_BAND_ELSE)


def spending_segment(lifespan: Column, spending: Column, vip_above: int = 5000) -> Column:
    """VIP: at least 12 months of history and spend above ``vip_above``;
    Regular: 12 months or more otherwise; New: the rest, NULLs included."""
    return (F.when((lifespan >= 12) & (spending > vip_above), "VIP")
            .when(lifespan >= 12, "Regular").otherwise("New"))


# ---------------------------------------------------------------- exploration

def dimension_members(c: DataFrame) -> DataFrame:
    """Sorted distinct customer countries."""
    return c.select("country").distinct().orderBy("country")


def product_hierarchy_members(p: DataFrame) -> DataFrame:
    """Distinct (category, subcategory, product_name), sorted, NULLs first."""
    cols = ["category", "subcategory", "product_name"]
    return p.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def order_date_range(f: DataFrame) -> DataFrame:
    """First and last order date and the calendar months between them."""
    return (f.agg(F.min("order_date").alias("first_order_date"),
                  F.max("order_date").alias("last_order_date"))
            .withColumn("order_range_months",
                        month_boundaries("first_order_date", "last_order_date")))


def customer_age_range(c: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Oldest and youngest birthdate and their ages in year boundaries."""
    r = c.filter(F.col("birthdate").isNotNull()).agg(
        F.min("birthdate").alias("oldest_birthdate"),
        F.max("birthdate").alias("youngest_birthdate"))
    return r.select("oldest_birthdate",
                    age_in_years("oldest_birthdate", as_of).alias("oldest_age"),
                    "youngest_birthdate",
                    age_in_years("youngest_birthdate", as_of).alias("youngest_age"))


def headline_measures(f: DataFrame, c: DataFrame, p: DataFrame) -> DataFrame:
    """One row: sales, quantity, integer average price, lines, distinct orders,
    products, customers and distinct ordering customers."""
    facts = f.agg(
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        int_avg("price").alias("avg_price"),
        F.count(F.lit(1)).alias("order_lines"),
        F.count_distinct("order_number").alias("total_orders"),
        F.count_distinct("customer_key").alias("ordering_customers"))
    return facts.select(
        "total_sales", "total_quantity", "avg_price", "order_lines", "total_orders",
        p.select(F.count("product_key")).scalar().alias("total_products"),
        c.select(F.count("customer_key")).scalar().alias("total_customers"),
        "ordering_customers")


def key_metrics(f: DataFrame, c: DataFrame, p: DataFrame) -> DataFrame:
    """The six headline metrics as (metric, value) rows."""
    facts = f.agg(
        F.sum("sales_amount").cast("long").alias("Total Sales"),
        F.sum("quantity").cast("long").alias("Total Quantity"),
        int_avg("price").cast("long").alias("Average Price"),
        F.count_distinct("order_number").cast("long").alias("Total Orders"))
    wide = facts.select(
        "*",
        p.select(F.count_distinct("product_name")).scalar().cast("long").alias("Total Products"),
        c.select(F.count("customer_key")).scalar().cast("long").alias("Total Customers"))
    names = ["Total Sales", "Total Quantity", "Average Price", "Total Orders",
             "Total Products", "Total Customers"]
    return wide.unpivot([], names, "metric", "value")


# ------------------------------------------------------------------ magnitude

def customers_by_country(c: DataFrame) -> DataFrame:
    return (c.groupBy("country").agg(F.count(F.lit(1)).alias("total_customers"))
            .orderBy(F.desc("total_customers")))


def customers_by_gender(c: DataFrame) -> DataFrame:
    return (c.groupBy("gender").agg(F.count(F.lit(1)).alias("total_customers"))
            .orderBy(F.desc("total_customers")))


def products_by_category(p: DataFrame, known_only: bool = False) -> DataFrame:
    """Products per category; ``known_only`` drops NULL and ``n/a``."""
    if known_only:
        p = p.filter(F.col("category").isNotNull() & (F.col("category") != "n/a"))
    return (p.groupBy("category").agg(F.count(F.lit(1)).alias("total_products"))
            .orderBy(F.desc("total_products")))


def avg_cost_by_category(p: DataFrame, known_only: bool = False) -> DataFrame:
    """Truncated integer mean cost per category, highest first."""
    if known_only:
        p = p.filter(F.col("category").isNotNull() & (F.col("category") != "n/a"))
    return (p.groupBy("category").agg(int_avg("cost").cast("int").alias("avg_cost"))
            .orderBy(F.desc("avg_cost")))


def known_category(df: DataFrame) -> DataFrame:
    return df.filter(F.col("category").isNotNull() & (F.col("category") != "n/a"))


def revenue_by_category(f: DataFrame, p: DataFrame, known_only: bool = False) -> DataFrame:
    """Sales per category over all lines; ``known_only`` drops the NULL and
    ``n/a`` groups (orphan lines included), as the published view does."""
    out = rollup_to_attributes(f, p, "product_key", ["category"],
                               [Measure("total_revenue", "sum", "sales_amount")])
    if known_only:
        out = known_category(out)
    return out.orderBy(F.desc("total_revenue"))


def revenue_by_customer(f: DataFrame, c: DataFrame) -> DataFrame:
    return (rollup_to_keys(f, c, "customer_key", ["first_name", "last_name"],
                           [Measure("total_revenue", "sum", "sales_amount")])
            .select("customer_key", "first_name", "last_name", "total_revenue")
            .orderBy(F.desc("total_revenue")))


def items_by_country(f: DataFrame, c: DataFrame) -> DataFrame:
    return (rollup_to_attributes(f, c, "customer_key", ["country"],
                                 [Measure("total_sold_items", "sum", "quantity")])
            .orderBy(F.desc("total_sold_items")))


# -------------------------------------------------------------------- ranking

def revenue_by_product_name(f: DataFrame, p: DataFrame) -> DataFrame:
    return rollup_to_attributes(f, p, "product_key", ["product_name"],
                                [Measure("total_revenue", "sum", "sales_amount")])


def top_products(f: DataFrame, p: DataFrame, k: int = 5, best: bool = True) -> DataFrame:
    """The ``k`` best (or worst) product names by revenue; ties by name. A
    product without any revenue figure ranks below all others."""
    rev = revenue_by_product_name(f, p)
    measure = (F.col("total_revenue").desc_nulls_last() if best
               else F.col("total_revenue").asc_nulls_first())
    return top_k(rev, [measure, F.col("product_name").asc_nulls_last()], k)


def ranked_products(f: DataFrame, p: DataFrame, k: int = 5) -> DataFrame:
    """Product names whose revenue rank (gaps after ties) is at most ``k``."""
    rev = revenue_by_product_name(f, p)
    return rank_at_most(rev, [F.col("total_revenue").desc_nulls_last()], k,
                        name="rank_products")


def revenue_per_customer(f: DataFrame, c: DataFrame) -> DataFrame:
    return rollup_to_keys(f, c, "customer_key", ["first_name", "last_name"],
                          [Measure("total_revenue", "sum", "sales_amount")])


def top_customers(f: DataFrame, c: DataFrame, k: int = 10) -> DataFrame:
    rev = revenue_per_customer(f, c).select("customer_key", "first_name", "last_name",
                                            "total_revenue")
    return top_k(rev, [F.col("total_revenue").desc_nulls_last(),
                       F.col("customer_key").asc_nulls_last()], k)


def least_active_customers(f: DataFrame, c: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` ordering customers with the fewest distinct orders."""
    per = rollup_to_rows(f, c, "customer_key", ["first_name", "last_name"],
                         [Measure("total_orders", "distinct", "order_number")])
    per = per.select("customer_key", "first_name", "last_name", "total_orders")
    return top_k(per, [F.col("total_orders").asc_nulls_last(),
                       F.col("customer_key").asc_nulls_last()], k)


# ---------------------------------------------------------------- over time

def monthly_trend(f: DataFrame, key_style: str = "year_month") -> DataFrame:
    """Sales, distinct customers and quantity per calendar month.

    ``key_style``: ``year_month`` (order_year, order_month), ``month_start``
    (order_date truncated to the month) or ``label`` (``yyyy-MMM`` text, which
    sorts as text)."""
    lines = dated(f)
    if key_style == "year_month":
        keys = {"order_year": F.year("order_date"), "order_month": F.month("order_date")}
    elif key_style == "month_start":
        keys = {"order_date": F.trunc("order_date", "month")}
    elif key_style == "label":
        keys = {"order_date": F.date_format("order_date", "yyyy-MMM")}
    else:
        raise ValueError(key_style)
    out = lines.groupBy(*[e.alias(n) for n, e in keys.items()]).agg(
        F.sum("sales_amount").alias("total_sales"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.sum("quantity").alias("total_quantity"))
    return out.orderBy(*keys)


def cumulative_sales(f: DataFrame, grain: str = "year") -> DataFrame:
    """Sales per period with a running total and a running mean of the
    periods' integer average prices. The window runs over one row per
    period, a calendar-bounded table."""
    per = (dated(f).groupBy(F.trunc("order_date", grain).alias("order_date"))
           .agg(F.sum("sales_amount").alias("total_sales"),
                int_avg("price").alias("avg_price")))
    w = Window.orderBy("order_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (per.select(
        "order_date", "total_sales",
        F.sum("total_sales").over(w).alias("running_total_sales"),
        int_div(F.sum("avg_price").over(w), F.count(F.lit(1)).over(w))
        .alias("moving_average_price"))
        .orderBy("order_date"))


def customer_running_sales(f: DataFrame) -> DataFrame:
    """Daily sales per customer and their running total; the window holds at
    most one row per customer and day."""
    daily = dated(f).groupBy("customer_key", "order_date").agg(
        F.sum("sales_amount").alias("daily_sales"))
    w = (Window.partitionBy("customer_key").orderBy("order_date")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_sales", F.sum("daily_sales").over(w))


def product_yoy(f: DataFrame, p: DataFrame) -> DataFrame:
    """Yearly sales per product name against its average year and its previous
    year present."""
    per = rollup_to_attributes(dated(f).withColumn("order_year", F.year("order_date")),
                               p, "product_key", ["product_name"],
                               [Measure("current_sales", "sum", "sales_amount")],
                               extra_keys=["order_year"])
    by_name = Window.partitionBy("product_name")
    ordered = by_name.orderBy("order_year")
    avg_sales = int_div(F.sum("current_sales").over(by_name),
                        F.count("current_sales").over(by_name))
    out = per.select("order_year", "product_name", "current_sales",
                     avg_sales.alias("avg_sales"),
                     F.lag("current_sales", 1).over(ordered).alias("py_sales"))
    return out.select(
        "order_year", "product_name", "current_sales", "avg_sales",
        (F.col("current_sales") - F.col("avg_sales")).alias("diff_avg"),
        F.when(F.col("current_sales") - F.col("avg_sales") > 0, "Above Avg")
        .when(F.col("current_sales") - F.col("avg_sales") < 0, "Below Avg")
        .otherwise("Avg").alias("avg_change"),
        "py_sales",
        (F.col("current_sales") - F.col("py_sales")).alias("diff_py"),
        F.when(F.col("current_sales") - F.col("py_sales") > 0, "Increase")
        .when(F.col("current_sales") - F.col("py_sales") < 0, "Decrease")
        .otherwise("No Change").alias("py_change"))


# --------------------------------------------------------------- segmentation

def cost_band(cost: Column) -> Column:
    """Cost band label; NULL cost falls to the last band."""
    expr = None
    for label, test in COST_BANDS:
        expr = F.when(test(cost), label) if expr is None else expr.when(test(cost), label)
    return expr.otherwise(COST_BAND_ELSE)


def cost_segments(p: DataFrame) -> DataFrame:
    return (p.groupBy(cost_band(F.col("cost")).alias("cost_range"))
            .agg(F.count(F.lit(1)).alias("total_products"))
            .orderBy(F.desc("total_products")))


def customer_segments(f: DataFrame, c: DataFrame, vip_above: int = 5000) -> DataFrame:
    """Customers per spending segment over all lines (no date filter)."""
    per = rollup_to_keys(f, c, "customer_key", [],
                         [Measure("total_spending", "sum", "sales_amount"),
                          Measure("first_order", "min", "order_date"),
                          Measure("last_order", "max", "order_date")])
    seg = spending_segment(month_boundaries("first_order", "last_order"),
                           F.col("total_spending"), vip_above)
    return (per.groupBy(seg.alias("customer_segment"))
            .agg(F.count("customer_key").alias("total_customers"))
            .orderBy(F.desc("total_customers")))


def category_share(f: DataFrame, p: DataFrame) -> DataFrame:
    """Sales per category and its percentage of all sales, 2 decimals."""
    per = rollup_to_attributes(f, p, "product_key", ["category"],
                               [Measure("total_sales", "sum", "sales_amount")])
    overall = per.select(F.sum("total_sales")).scalar()
    return (per.select("category", "total_sales", overall.alias("overall_sales"))
            .withColumn("percentage_of_total",
                        round_half_up(percent("total_sales", "overall_sales"), 2))
            .orderBy(F.desc("total_sales")))


# ------------------------------------------------------------ entity reports

def customer_report(f: DataFrame, c: DataFrame, as_of: str = AS_OF,
                    vip_above: int = 5000, as_view: bool = False) -> DataFrame:
    """One row per customer with dated sales (plus one NULL row for orphan
    lines): demographics, age group, segment, recency, totals and averages.
    ``as_view`` keeps the plan lazy, for a view that must follow its tables.

    The warehouse script also emitted ``total_products`` under the name
    ``lifespan`` through a missing comma; both true columns are returned here.
    """
    rows = rollup_to_rows(
        dated(f), c, "customer_key",
        ["customer_number", "first_name", "last_name", "birthdate"],
        [Measure("first_order_date", "min", "order_date"),
         Measure("last_order_date", "max", "order_date"),
         Measure("total_orders", "distinct", "order_number"),
         Measure("total_sales", "sum", "sales_amount"),
         Measure("total_quantity", "sum", "quantity"),
         Measure("total_products", "distinct", "product_key")], as_view)
    age = age_in_years("birthdate", as_of)
    lifespan = month_boundaries("first_order_date", "last_order_date")
    out = rows.select(
        "customer_key", "customer_number",
        F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "),
                 F.coalesce("last_name", F.lit(""))).alias("customer_name"),
        age.alias("age"), age_group(age).alias("age_group"),
        spending_segment(lifespan, F.col("total_sales"), vip_above).alias("customer_segment"),
        "last_order_date",
        month_boundaries("last_order_date", as_date_literal(as_of)).alias("recency"),
        "total_orders", "total_sales", "total_quantity", "total_products",
        lifespan.alias("lifespan"))
    return out.withColumns({
        "avg_order_value": int_div("total_sales", "total_orders"),
        "avg_monthly_spend": F.when(F.col("lifespan") == 0, F.col("total_sales").cast("long"))
                              .otherwise(int_div("total_sales", "lifespan")),
    })


def product_segment(sales: Column, high_above: int = 50000, mid_from: int = 10000) -> Column:
    return (F.when(sales > high_above, "High-Performer")
            .when(sales >= mid_from, "Mid-Range").otherwise("Low-Performer"))


def product_report(f: DataFrame, p: DataFrame, as_of: str = AS_OF,
                   high_above: int = 50000, mid_from: int = 10000, as_view: bool = False) -> DataFrame:
    """One row per product with dated sales (plus one NULL row for orphan
    lines): attributes, recency, segment, lifespan, totals and averages.
    ``as_view`` keeps the plan lazy, for a view that must follow its tables."""
    lines = dated(f).withColumn(
        "_unit_price",
        F.when(F.col("quantity") != 0,
               F.col("sales_amount").cast("double") / F.col("quantity").cast("double")))
    rows = rollup_to_rows(
        lines, p, "product_key", ["product_name", "category", "subcategory", "cost"],
        [Measure("first_sale_date", "min", "order_date"),
         Measure("last_sale_date", "max", "order_date"),
         Measure("total_orders", "distinct", "order_number"),
         Measure("total_sales", "sum", "sales_amount"),
         Measure("total_quantity", "sum", "quantity"),
         Measure("total_customers", "distinct", "customer_key"),
         Measure("_unit_sum", "sum", "_unit_price"),
         Measure("_unit_n", "count", "_unit_price")], as_view)
    lifespan = month_boundaries("first_sale_date", "last_sale_date")
    out = rows.select(
        "product_key", "product_name", "category", "subcategory", "cost",
        "last_sale_date",
        month_boundaries("last_sale_date", as_date_literal(as_of)).alias("recency"),
        product_segment(F.col("total_sales"), high_above, mid_from).alias("product_segment"),
        lifespan.alias("lifespan"),
        "total_orders", "total_sales", "total_quantity", "total_customers",
        round_half_up(F.try_divide("_unit_sum", "_unit_n"), 1).alias("avg_selling_price"))
    return out.withColumns({
        "avg_order_revenue": int_div("total_sales", "total_orders"),
        "avg_monthly_revenue": F.when(F.col("lifespan") == 0, F.col("total_sales").cast("long"))
                                .otherwise(int_div("total_sales", "lifespan")),
    })


# ------------------------------------------------------ reports for visuals

def report_customer_ages(f: DataFrame, c: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """(customer_key, age_group) of the customer report's rows without the
    report's totals: one row per customer with dated lines, and one NULL-key
    row ('50 and above', as its age is unknown) when dated lines have keys
    missing from the dimension."""
    keys = dated(f).select("customer_key").distinct()
    dim = c.select(F.col("customer_key").alias("_ck"), "birthdate")
    joined = keys.join(dim, F.col("customer_key") == F.col("_ck"), "left")
    return joined.select(F.col("_ck").alias("customer_key"),
                         age_group(age_in_years("birthdate", as_of)).alias("age_group")).distinct()


def report_product_attributes(f: DataFrame, p: DataFrame) -> DataFrame:
    """Attributes of the products in the product report that have a key:
    products with at least one dated line."""
    keys = dated(f).select("product_key").distinct()
    return p.join(keys, "product_key", "left_semi").select(
        "product_key", "product_name", "category", "subcategory")


def age_group_spending(f: DataFrame, c: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Sales, line count and mean line amount per age group of the customers
    in the customer report, over all their lines, undated ones included."""
    report = report_customer_ages(f, c, as_of).filter(F.col("customer_key").isNotNull())
    per_key = f.groupBy("customer_key").agg(
        F.sum("sales_amount").alias("total_sales"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count("sales_amount").alias("_n_sales"))
    joined = per_key.join(report, "customer_key")
    return joined.groupBy("age_group").agg(
        F.sum("total_sales").alias("total_sales"),
        F.sum("total_orders").alias("total_orders"),
        int_div(F.sum("total_sales"), F.sum("_n_sales")).alias("average_order_value"))


def age_group_products(f: DataFrame, c: DataFrame, p: DataFrame,
                       as_of: str = AS_OF, as_view: bool = False) -> DataFrame:
    """Quantity per age group and product with category and subcategory
    totals, and three dense ranks within each age group.

    Every customer-report row meets all its fact lines (undated too) and the
    product report's attributes; the NULL-key report row meets no line and
    gives a row with NULL product columns and quantity. The quantities are
    written once before they are ranked, except for a view (``as_view``), which
    must follow its tables.
    """
    report = report_customer_ages(f, c, as_of)
    products = report_product_attributes(f, p)
    # Lines take their customer's age group first: few rows per product remain.
    with_age = f.select("customer_key", "product_key", "quantity").join(report, "customer_key")
    unmatched = report.filter(F.col("customer_key").isNull()).select(
        "age_group", F.lit(None).cast("long").alias("product_key"), F.lit(None).cast("long").alias("q"))
    per_age_product = (with_age.groupBy("age_group", "product_key").agg(F.sum("quantity").alias("q"))
                       .unionByName(unmatched))
    with_attrs = attach(per_age_product, products, "product_key",
                        ["product_name", "category", "subcategory"])
    grouped = with_attrs.groupBy("age_group", "category", "subcategory", "product_name") \
        .agg(F.sum("q").alias("product_quantity"))
    if not as_view:
        grouped = materialize(grouped)
    cat = grouped.groupBy("age_group", "category").agg(
        F.sum("product_quantity").alias("category_quantity"))
    sub = grouped.groupBy("age_group", "subcategory").agg(
        F.sum("product_quantity").alias("subcategory_quantity"))
    out = _join_null_safe(grouped, cat, ["age_group", "category"])
    out = _join_null_safe(out, sub, ["age_group", "subcategory"])
    out = with_dense_ranks(out, [("product_quantity", "rank_by_product"),
                                 ("category_quantity", "rank_by_category"),
                                 ("subcategory_quantity", "rank_by_subcategory")],
                           ["age_group"])
    return out.select("age_group", "category", "subcategory", "product_name",
                      "product_quantity", "rank_by_product", "category_quantity",
                      "subcategory_quantity", "rank_by_category", "rank_by_subcategory")


def quarterly_top_products(f: DataFrame, p: DataFrame, k: int = 3) -> DataFrame:
    """Per quarter (years pooled), product-month rows whose quantity is in the
    top ``k`` dense ranks, with product, month and quarter totals and a rank
    of quarters by total quantity."""
    lines = dated(f).select("product_key", "quantity",
                            F.quarter("order_date").alias("order_quarter"),
                            F.month("order_date").alias("order_month"))
    grouped = rollup_to_attributes(lines, p, "product_key", ["product_name"],
                                   [Measure("month_quantity", "sum", "quantity")],
                                   extra_keys=["order_quarter", "order_month"])
    pq = grouped.groupBy("order_quarter", "product_name").agg(
        F.sum("month_quantity").alias("product_quarter_quantity"))
    # At most four quarters: a proven bound for broadcasting.
    quarters = grouped.groupBy("order_quarter").agg(
        F.sum("month_quantity").alias("quarter_quantity"))
    kept = rank_at_most(grouped, [F.col("month_quantity").desc_nulls_last()], k,
                        name="rank_in_quarter", dense=True, partition_by=["order_quarter"])
    kept = _join_null_safe(kept, pq, ["order_quarter", "product_name"])
    present = kept.select("order_quarter").distinct()
    ranked_quarters = F.broadcast(quarters.join(present, "order_quarter").withColumn(
        "quarter_rank",
        F.dense_rank().over(Window.orderBy(F.col("quarter_quantity").desc_nulls_last()))))
    out = kept.join(ranked_quarters, "order_quarter")
    return out.select("order_quarter", "order_month", "product_name", "month_quantity",
                      "product_quarter_quantity",
                      F.col("month_quantity").alias("product_month_quantity"),
                      "quarter_quantity", "rank_in_quarter", "quarter_rank")


def product_sales_by_year(f: DataFrame, p: DataFrame) -> DataFrame:
    """Sales per (year, product key), the all-time total of the product's
    name, and a dense rank on that total over all rows."""
    per = (dated(f).groupBy(F.year("order_date").alias("order_year"), "product_key")
           .agg(F.sum("sales_amount").alias("yearly_sales")))
    named = attach(per, p, "product_key", ["product_name"]).drop("_dim_key")
    totals = named.groupBy("product_name").agg(F.sum("yearly_sales").alias("total_product_sales"))
    out = _join_null_safe(named, totals, ["product_name"])
    out = dense_rank_desc(out, "total_product_sales", "ranking")
    return out.select("order_year", "product_key", "product_name", "yearly_sales",
                      "total_product_sales", "ranking")


def category_sales_by_year(f: DataFrame, p: DataFrame) -> DataFrame:
    """Sales per (year, known category), the category's all-time total and a
    dense rank on it."""
    per = rollup_to_attributes(dated(f).withColumn("order_year", F.year("order_date")),
                               p, "product_key", ["category"],
                               [Measure("yearly_category_sales", "sum", "sales_amount")],
                               extra_keys=["order_year"])
    per = per.filter(F.col("category").isNotNull())
    totals = per.groupBy("category").agg(
        F.sum("yearly_category_sales").alias("total_category_sales"))
    out = per.join(totals, "category")
    out = dense_rank_desc(out, "total_category_sales", "ranking")
    return out.select("order_year", "category", "yearly_category_sales",
                      "total_category_sales", "ranking")


# ------------------------------------------------------------- other queries

def labelled_customer_cohorts(c: DataFrame, f: DataFrame, as_of: str = AS_OF,
                              spend_at_least: int = 10000) -> DataFrame:
    """Customers tagged 'male over 40', 'female over 40' and 'high spender';
    one customer may carry several labels."""
    age = age_in_years("birthdate", as_of)
    people = c.select("customer_key", "first_name", "last_name", "gender", age.alias("age"))
    male = people.filter((F.col("gender") == "Male") & (F.col("age") > 40)) \
        .select("customer_key", "first_name", "last_name", F.lit("male over 40").alias("label"))
    female = people.filter((F.col("gender") == "Female") & (F.col("age") > 40)) \
        .select("customer_key", "first_name", "last_name", F.lit("female over 40").alias("label"))
    spend = f.groupBy("customer_key").agg(F.sum("sales_amount").alias("s")) \
        .filter(F.col("s") >= spend_at_least)
    high = c.join(spend, "customer_key").select(
        "customer_key", "first_name", "last_name", F.lit("high spender").alias("label"))
    return male.unionByName(female).unionByName(high).distinct() \
        .orderBy("customer_key", "label")


def oldest_customers_page(c: DataFrame, offset: int = 20, limit: int = 10) -> DataFrame:
    """One page of customers from oldest to youngest."""
    return (c.filter(F.col("birthdate").isNotNull())
            .select("customer_key", "first_name", "last_name", "birthdate")
            .orderBy("birthdate", "customer_key").offset(offset).limit(limit))


def customer_spend_lookup(f: DataFrame, min_sales: int = 50000,
                          customer_key: int | None = None) -> DataFrame:
    """Customers whose total sales reach ``min_sales``, optionally one key.
    The key filter is applied before aggregation and reaches the scan."""
    if customer_key is not None:
        f = f.filter(F.col("customer_key") == F.lit(customer_key))
    return (f.groupBy("customer_key").agg(F.sum("sales_amount").alias("total_sales"))
            .filter(F.col("total_sales") >= min_sales))


def repeated_fact_lines(f: DataFrame) -> DataFrame:
    """Fact lines occurring more than once, with their number of copies."""
    return (f.groupBy(*f.columns).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def approx_monthly_customers(f: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per month."""
    return (dated(f).groupBy(F.year("order_date").alias("order_year"),
                             F.month("order_date").alias("order_month"))
            .agg(F.approx_count_distinct("customer_key", rsd).cast("double")
                 .alias("approx_customers")))


def approx_sales_quantiles(f: DataFrame, quantiles=(0.5, 0.9, 0.99),
                           accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of line sales (rank error at most n/accuracy)."""
    qs = [float(q) for q in quantiles]
    arr = f.agg(F.percentile_approx("sales_amount", qs, accuracy).alias("v"))
    return arr.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"),
        F.col("value").cast("long").alias("value"))


def order_ledger(f: DataFrame) -> DataFrame:
    """Every order in one sequence by date, undated orders last, with its place
    and the total sales up to it."""
    orders = f.groupBy("order_number").agg(
        F.min("order_date").alias("order_date"), F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("order_sales"))
    return number_rows(orders, [F.col("order_date").asc_nulls_last(), F.col("order_number")],
                       position="order_position", sums={"running_sales": "order_sales"})


def monthly_cohort_retention(f: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many order in each later
    month. Lines are reduced to customers and months before anything else."""
    month = F.trunc("order_date", "month")
    active = dated(f).select("customer_key", month.alias("month")).distinct()
    first = active.groupBy("customer_key").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = first.select("cohort_month", F.explode("months").alias("month")) \
        .groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("active_customers"))
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_customers", everyone).withColumn(
        "active_pct", F.col("active_customers") * 100.0 / F.col("cohort_customers"))


def delete_old_customers(c: DataFrame, as_of: str = AS_OF, max_age: int = 60) -> DataFrame:
    """Customers kept by the retention rule: drop those aged ``max_age`` or
    more; unknown birthdates stay."""
    age = age_in_years("birthdate", as_of)
    return c.filter(~F.coalesce(age >= max_age, F.lit(False)))


def _join_null_safe(left: DataFrame, right: DataFrame, cols) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond).drop(*[f"_r_{c}" for c in cols])


# ------------------------------------------------------------------ the jobs

def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def customer_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The customer report, also published as a view that follows its tables."""
    t = _t(spark, root)
    publish_view(customer_report(t.fact_sales, t.dim_customers, as_view=True), "report_customers")
    return customer_report(t.fact_sales, t.dim_customers)


def product_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The product report, also published as a view that follows its tables."""
    t = _t(spark, root)
    publish_view(product_report(t.fact_sales, t.dim_products, as_view=True), "report_products")
    return product_report(t.fact_sales, t.dim_products)


def age_group_products_job(spark, root):
    t = _t(spark, root)
    return age_group_products(t.fact_sales, t.dim_customers, t.dim_products)


def age_group_spending_job(spark, root):
    t = _t(spark, root)
    return age_group_spending(t.fact_sales, t.dim_customers)


def approx_monthly_customers_job(spark, root):
    return approx_monthly_customers(_t(spark, root).fact_sales)


def approx_sales_quantiles_job(spark, root):
    return approx_sales_quantiles(_t(spark, root).fact_sales)


def avg_cost_by_category_job(spark, root):
    return publish_view(avg_cost_by_category(_t(spark, root).dim_products),
                        "avg_cost_by_category")


def category_sales_by_year_job(spark, root):
    t = _t(spark, root)
    return category_sales_by_year(t.fact_sales, t.dim_products)


def category_share_job(spark, root):
    t = _t(spark, root)
    return category_share(t.fact_sales, t.dim_products)


def cost_segments_job(spark, root):
    return cost_segments(_t(spark, root).dim_products)


def cumulative_sales_job(spark, root):
    return cumulative_sales(_t(spark, root).fact_sales)


def customer_age_range_job(spark, root):
    return customer_age_range(_t(spark, root).dim_customers)


def customer_running_sales_job(spark, root):
    return customer_running_sales(_t(spark, root).fact_sales)


def customer_segments_job(spark, root):
    t = _t(spark, root)
    return customer_segments(t.fact_sales, t.dim_customers)


def customer_spend_lookup_job(spark, root):
    return customer_spend_lookup(_t(spark, root).fact_sales)


def customers_by_country_job(spark, root):
    return publish_view(customers_by_country(_t(spark, root).dim_customers),
                        "customers_by_country")


def customers_by_gender_job(spark, root):
    return publish_view(customers_by_gender(_t(spark, root).dim_customers),
                        "customers_by_gender")


def delete_old_customers_job(spark, root):
    """The retention: the customer table rewritten as a new version holding
    only the survivors."""
    from galena.sources.versioned import job_table

    return job_table(spark, "delete_old_customers", root, "dim_customers",
                     delete_old_customers(_t(spark, root).dim_customers))


def headline_measures_job(spark, root):
    t = _t(spark, root)
    return headline_measures(t.fact_sales, t.dim_customers, t.dim_products)


def items_by_country_job(spark, root):
    t = _t(spark, root)
    return publish_view(items_by_country(t.fact_sales, t.dim_customers), "items_by_country")


def key_metrics_job(spark, root):
    t = _t(spark, root)
    return key_metrics(t.fact_sales, t.dim_customers, t.dim_products)


def labelled_customer_cohorts_job(spark, root):
    t = _t(spark, root)
    return labelled_customer_cohorts(t.dim_customers, t.fact_sales)


def least_active_customers_job(spark, root):
    t = _t(spark, root)
    return least_active_customers(t.fact_sales, t.dim_customers)


def monthly_trend_job(spark, root):
    return monthly_trend(_t(spark, root).fact_sales)


def oldest_customers_page_job(spark, root):
    return oldest_customers_page(_t(spark, root).dim_customers)


def order_date_range_job(spark, root):
    return order_date_range(_t(spark, root).fact_sales)


def product_hierarchy_members_job(spark, root):
    return product_hierarchy_members(_t(spark, root).dim_products)


def product_sales_by_year_job(spark, root):
    t = _t(spark, root)
    return product_sales_by_year(t.fact_sales, t.dim_products)


def product_yoy_job(spark, root):
    t = _t(spark, root)
    return product_yoy(t.fact_sales, t.dim_products)


def products_by_category_job(spark, root):
    return publish_view(products_by_category(_t(spark, root).dim_products),
                        "products_by_category")


def quarterly_top_products_job(spark, root):
    t = _t(spark, root)
    return quarterly_top_products(t.fact_sales, t.dim_products)


def ranked_products_job(spark, root):
    t = _t(spark, root)
    return ranked_products(t.fact_sales, t.dim_products)


def repeated_fact_lines_job(spark, root):
    return repeated_fact_lines(_t(spark, root).fact_sales)


def revenue_by_category_job(spark, root):
    t = _t(spark, root)
    return publish_view(revenue_by_category(t.fact_sales, t.dim_products), "revenue_by_category")


def revenue_by_customer_job(spark, root):
    t = _t(spark, root)
    return publish_view(revenue_by_customer(t.fact_sales, t.dim_customers),
                        "revenue_by_customer")


def top_customers_job(spark, root):
    t = _t(spark, root)
    return top_customers(t.fact_sales, t.dim_customers)


def top_products_job(spark, root):
    t = _t(spark, root)
    return top_products(t.fact_sales, t.dim_products)


# Declared rules of the star schema.
STAR_RULES = [
    Rule("dim_customers", "customer_key", "not_null"),
    Rule("dim_customers", "customer_key", "unique"),
    Rule("dim_products", "product_key", "not_null"),
    Rule("dim_products", "product_key", "unique"),
    Rule("fact_sales", "order_number", "not_null"),
    Rule("fact_sales", "customer_key", "foreign_key", "dim_customers", "customer_key"),
    Rule("fact_sales", "product_key", "foreign_key", "dim_products", "product_key"),
    Rule("dim_customers", "customer_number", "max_length", limit=50),
    Rule("dim_products", "product_name", "max_length", limit=50),
]


def star_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = _t(spark, root)
    return {"fact_sales": t.fact_sales, "dim_customers": t.dim_customers,
            "dim_products": t.dim_products}


def check_constraints_job(spark, root):
    """Violation counts per rule, counted on the violating rows set aside."""
    from galena.session import job_folder

    return count_violations(spark, STAR_RULES, write_quarantine(
        star_tables(spark, root), job_folder(spark, "check_constraints", root)).values())


def write_quarantine(tables: dict[str, DataFrame], quarantine_root: str) -> dict[str, DataFrame]:
    """Write the rows of each table that break a rule as the next version of
    ``<quarantine_root>/<table>``, once each, with a bit for every broken rule, and
    return the written tables."""
    from galena.sources.versioned import write_next

    return {t: write_next(broken_rows(tables, t, STAR_RULES), quarantine_root, t) for t in tables}


def quarantine_rows(tables: dict[str, DataFrame], quarantine_root: str) -> DataFrame:
    """The violating rows as they were set aside, one for each rule a row
    breaks: the rule's table, column and kind, then the columns of all three
    tables, NULL where the row's table has no such column."""
    columns = dict.fromkeys(c for t in ("dim_customers", "dim_products", "fact_sales")
                            for c in tables[t].columns)
    aside = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), write_quarantine(tables, quarantine_root).values())
    rules = F.array(*(F.when(F.col("broken").bitwiseAND(F.lit(1 << i)) != 0, F.struct(
        F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"), F.lit(r.kind).alias("rule")))
        for i, r in enumerate(STAR_RULES)))
    each = aside.select("*", F.explode(F.array_compact(rules)).alias("r"))
    return each.select("r.*", *columns)


def quarantine_rows_job(spark, root):
    """Every row that breaks a star-schema rule, written apart for repair."""
    from galena.session import job_folder

    return quarantine_rows(star_tables(spark, root), job_folder(spark, "quarantine_rows", root))


def customer_countries_job(spark, root):
    """Sorted distinct customer countries."""
    return dimension_members(_t(spark, root).dim_customers)


def bottom_products_job(spark, root):
    """The five product names with the lowest revenue."""
    t = _t(spark, root)
    return top_products(t.fact_sales, t.dim_products, best=False)


def monthly_trend_by_month_start_job(spark, root):
    return monthly_trend(_t(spark, root).fact_sales, key_style="month_start")


def monthly_trend_by_label_job(spark, root):
    return monthly_trend(_t(spark, root).fact_sales, key_style="label")


def known_products_by_category_job(spark, root):
    return publish_view(products_by_category(_t(spark, root).dim_products, known_only=True),
                        "known_products_by_category")


def known_avg_cost_by_category_job(spark, root):
    return publish_view(avg_cost_by_category(_t(spark, root).dim_products, known_only=True),
                        "known_avg_cost_by_category")


def known_revenue_by_category_job(spark, root):
    t = _t(spark, root)
    return publish_view(revenue_by_category(t.fact_sales, t.dim_products, known_only=True),
                        "known_revenue_by_category")


def cumulative_sales_by_month_job(spark, root):
    return cumulative_sales(_t(spark, root).fact_sales, grain="month")


def order_ledger_job(spark, root):
    """The sales journal: every order by date with the running total."""
    return order_ledger(_t(spark, root).fact_sales)


def monthly_cohort_retention_job(spark, root):
    return monthly_cohort_retention(_t(spark, root).fact_sales)


STAR_REFERENCES = [
    Reference("fact_sales", "customer_key", "dim_customers", "customer_key"),
    Reference("fact_sales", "product_key", "dim_products", "product_key"),
]


def customer_retention(customers: DataFrame, sales: DataFrame, warehouse_root: str, as_of: str = AS_OF,
                       max_age: int = 60) -> tuple[DataFrame, DataFrame]:
    """Delete customers aged ``max_age`` or more with all their sales lines. Both
    tables are written below ``warehouse_root`` as new versions and returned."""
    from galena.sources.versioned import write_next

    old = age_in_years("birthdate", as_of) >= max_age
    kept = delete_with_dependents({"dim_customers": customers, "fact_sales": sales},
                                  [r for r in STAR_REFERENCES if r.parent == "dim_customers"], {"dim_customers": old})
    return tuple(write_next(kept[name], warehouse_root, name) for name in ("dim_customers", "fact_sales"))


def customer_retention_run_job(spark, root):
    """The sales lines that are left after the retention."""
    from galena.session import job_folder

    t = _t(spark, root)
    return customer_retention(t.dim_customers, t.fact_sales, job_folder(spark, "customer_retention_run", root))[1]


def retain_customers(spark: SparkSession, warehouse_root: str, as_of: str = AS_OF,
                     max_age: int = 60) -> DataFrame:
    """The scheduled retention: read the newest version of the customer
    table below ``warehouse_root``, write the survivors as the next version
    and return them. Running it again on its own output changes nothing."""
    from galena.sources.versioned import read_latest, write_next

    current = read_latest(spark, warehouse_root, "dim_customers")
    return write_next(delete_old_customers(current, as_of, max_age), warehouse_root,
                      "dim_customers")


# ------------------------------------------------------------ published views

# View name -> its report over the fact lines, customers and products.
REPORT_VIEWS = {
    "total_customers_by_country": lambda f, c, p: customers_by_country(c),
    "total_customers_by_gender": lambda f, c, p: customers_by_gender(c),
    "total_products_by_category": lambda f, c, p: products_by_category(p, known_only=True),
    "avg_cost_by_category": lambda f, c, p: avg_cost_by_category(p, known_only=True),
    "total_revenue_by_category": lambda f, c, p: revenue_by_category(f, p, known_only=True),
    "total_revenue_by_customer": lambda f, c, p: revenue_by_customer(f, c),
    "total_sold_items_by_country": lambda f, c, p: items_by_country(f, c),
    "report_key_metrics": key_metrics,
    "report_customers": lambda f, c, p: customer_report(f, c, as_view=True),
    "report_products": lambda f, c, p: product_report(f, p, as_view=True),
    "product_analysis_by_year": lambda f, c, p: product_sales_by_year(f, p),
    "product_category_analysis_by_year": lambda f, c, p: category_sales_by_year(f, p),
    "age_group_spending": lambda f, c, p: age_group_spending(f, c),
    "age_group_report": lambda f, c, p: age_group_products(f, c, p, as_view=True),
}


def publish_reports(f: DataFrame, c: DataFrame, p: DataFrame) -> list[str]:
    """Publish every dashboard report as a session view and return the names.
    Each view is a lazy plan over the given tables."""
    for name, report in REPORT_VIEWS.items():
        publish_view(report(f, c, p), name)
    return list(REPORT_VIEWS)


def refresh_reports(spark: SparkSession) -> None:
    """Let the published views see files added to their tables since."""
    for name in REPORT_VIEWS:
        spark.catalog.refreshTable(name)
