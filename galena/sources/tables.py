"""Typed loading of the raw input tables.

Every table is read with an explicit schema so that types do not depend on
what a writer happened to produce, and so that Parquet column pruning and
filter pushdown apply from the first operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# DDL schemas of the input tables, one Parquet dataset per name.
SCHEMAS: dict[str, str] = {
    "dim_customers": (
        "customer_key bigint, customer_id bigint, customer_number string, "
        "first_name string, last_name string, country string, "
        "marital_status string, gender string, birthdate date, create_date date"
    ),
    "dim_products": (
        "product_key bigint, product_id bigint, product_number string, "
        "product_name string, category_id string, category string, "
        "subcategory string, maintenance string, cost int, "
        "product_line string, start_date date"
    ),
    "fact_sales": (
        "order_number string, product_key bigint, customer_key bigint, "
        "order_date date, shipping_date date, due_date date, "
        "sales_amount int, quantity int, price int"
    ),
    "fin_transactions": (
        "transaction_id bigint, customer_id bigint, supplier_name string, "
        "transaction_date date, amount decimal(10,2), currency string"
    ),
    "fin_customers": (
        "customer_id bigint, customer_name string, email string, phone string"
    ),
    "fin_suppliers": (
        "supplier_id string, supplier_name string, contact_name string, phone string"
    ),
    "fx_responses": (
        "request_date string, fetched_at timestamp_ntz, http_status int, body string"
    ),
    "catalog_titles": (
        "show_id string, type string, title string, director string, "
        "cast_member string, country string, date_added string, "
        "release_year string, rating string, duration string, "
        "listed_in string, description string"
    ),
    "catalog_titles_next": (
        "show_id string, type string, title string, director string, "
        "cast_member string, country string, date_added string, "
        "release_year string, rating string, duration string, "
        "listed_in string, description string"
    ),
    "retail_lines": (
        "source_file string, order_id string, product string, "
        "quantity_ordered string, price_each string, order_date string, "
        "purchase_address string"
    ),
    "retail_file_lines": (
        "source_file string, line_number bigint, order_id string, product string, "
        "quantity_ordered string, price_each string, order_date string, "
        "purchase_address string"
    ),
    "toll_file_lines": (
        "delivery_id bigint, file_name string, line_number bigint, line string"
    ),
    "staff_records": (
        "employee_id bigint, record_type string, first_name string, last_name string, "
        "age int, gender string, birth_date date, occupation string, salary int, dept_id bigint"
    ),
    "toll_messages": (
        "msg_offset bigint, topic_partition int, received_at timestamp_ntz, value string"
    ),
    "covid_deaths": (
        "location string, continent string, date timestamp_ntz, "
        "population double, total_cases double, new_cases double, "
        "total_deaths string, new_deaths string"
    ),
    "covid_vaccinations": (
        "location string, continent string, date timestamp_ntz, new_vaccinations string"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below folder ``root`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables below one folder: ``Tables(spark, root).fact_sales``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
