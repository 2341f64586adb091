"""Payroll: new hires arrive as a stream of salary rows and reach the salary table
and the personal data together; raises and bonuses are worked out from both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galena.plans.lessons import raise_and_bonus_columns
from galena.sources.tables import SCHEMAS, Tables
from galena.sources.versioned import is_folder
from galena.streaming.batches import add_batch, is_listed, read_batches
from galena.streaming.toll import file_source

SALARY = "employee_id long, first_name string, last_name string, occupation string, salary int, dept_id long"
PERSONAL = "employee_id long, first_name string, last_name string, age int, gender string, birth_date date"


def start_hiring(hires: DataFrame, personal: DataFrame, root: str):
    """Stream ``hires`` (columns of ``SALARY``) into the tables below ``root``: each
    row into the salary table, and an id and names into the personal data for every
    employee that neither ``personal`` nor an earlier hire has. Of several names for
    one employee the smallest is taken."""
    spark = personal.sparkSession

    def add(batch: DataFrame, number: int) -> None:
        if is_listed(spark, root, number):
            return
        known = personal.select("employee_id").union(read_batches(spark, root, "personal", PERSONAL).select("employee_id"))
        named = batch.groupBy("employee_id").agg(F.min(F.struct("first_name", "last_name")).alias("name")) \
            .join(known, "employee_id", "left_anti")
        missing = [F.lit(None).cast(kind).alias(name) for name, kind in (("age", "int"), ("gender", "string"), ("birth_date", "date"))]
        add_batch(root, number, {"salary": batch, "personal": named.select("employee_id", "name.*", *missing)})

    return (hires.writeStream.foreachBatch(add).option("checkpointLocation", f"{root}/state")
            .trigger(availableNow=True).start())


def payroll(salary: DataFrame, personal: DataFrame) -> DataFrame:
    """Each salary row with its raise and bonus, and whether the personal data know
    the employee."""
    known = personal.select(F.col("employee_id").alias("known_id")).distinct()
    new_salary, bonus = raise_and_bonus_columns()
    return salary.join(known, F.col("employee_id") == F.col("known_id"), "left").select(
        "employee_id", "occupation", "salary", "dept_id", F.col("known_id").isNotNull().alias("has_personal_data"),
        new_salary.cast("double").alias("new_salary"), bonus.cast("double").alias("bonus"))


def payroll_run(spark: SparkSession, records: DataFrame, hires: DataFrame, root: str) -> DataFrame:
    """Take in all new hires, then work out the payroll of everybody."""
    salary = records.where("record_type = 'salary'").select(*_names(SALARY))
    personal = records.where("record_type = 'personal'").select(*_names(PERSONAL))
    start_hiring(hires, personal, root).awaitTermination()
    return payroll(salary.unionByName(read_batches(spark, root, "salary", SALARY)),
                   personal.unionByName(read_batches(spark, root, "personal", PERSONAL)))


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def payroll_run_job(spark: SparkSession, root: str) -> DataFrame:
    """The payroll after all hires of the staff table have been streamed in. A later
    run takes in only hires that are new since."""
    from galena.session import job_folder

    table = f"{root.rstrip('/')}/staff_records.parquet"
    folder, glob = (table, None) if is_folder(spark, table) else (root, "staff_records.parquet")
    hires = file_source(spark, folder, SCHEMAS["staff_records"], glob).where("record_type = 'hire'").select(*_names(SALARY))
    return payroll_run(spark, Tables(spark, root).staff_records, hires, job_folder(spark, "payroll_run", root))
