"""Employee tables of a small municipal department: the relational
operations that need more than one built-in call.

``employee_demographics`` (employee_id, first_name, last_name, age, gender,
birth_date), ``employee_salary`` (employee_id, first_name, last_name,
occupation, salary, dept_id) and ``parks_departments`` (department_id,
department_name).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEMOGRAPHICS_SCHEMA = ("employee_id bigint, first_name string, last_name string, age int, "
                       "gender string, birth_date date")
SALARY_SCHEMA = ("employee_id bigint, first_name string, last_name string, occupation string, "
                 "salary int, dept_id int")


def raise_and_bonus_columns(pivot: int = 45000, bonus_dept: int = 6) -> tuple[Column, Column]:
    """New salary: +5% above ``pivot``, +7% below, NULL at exactly ``pivot``
    (no branch matches); a 10% bonus in department ``bonus_dept``. Decimal
    arithmetic, as the SQL literals are exact."""
    s = F.col("salary").cast("decimal(12,2)")
    new_salary = (F.when(F.col("salary") < pivot, s * F.lit(1.07).cast("decimal(4,2)"))
                  .when(F.col("salary") > pivot, s * F.lit(1.05).cast("decimal(4,2)")))
    return new_salary, F.when(F.col("dept_id") == bonus_dept, s * F.lit(0.10).cast("decimal(4,2)"))


def raise_and_bonus(salary: DataFrame, pivot: int = 45000, bonus_dept: int = 6) -> DataFrame:
    """Each employee's names and salary with the raise and bonus."""
    new_salary, bonus = raise_and_bonus_columns(pivot, bonus_dept)
    return salary.select("first_name", "last_name", "salary",
                         new_salary.alias("new_salary"), bonus.alias("bonus"))


def pair_with_next(salary: DataFrame) -> DataFrame:
    """Each employee beside the one whose id is one higher (a self-join on an
    expression key; both sides hash-partition on the id)."""
    a = salary.select(F.col("employee_id").alias("emp_id"), F.col("first_name").alias("emp_first"))
    b = salary.select(F.col("employee_id").alias("next_id"),
                      F.col("first_name").alias("next_first"))
    return a.join(b, F.col("emp_id") + 1 == F.col("next_id"))


def labelled_cohorts(demographics: DataFrame, salary: DataFrame, age_over: int = 40,
                     salary_at_least: int = 70000) -> DataFrame:
    """People labelled 'Old Man', 'Old Lady' (over ``age_over``) and 'Highly
    Paid Employee'; one person may carry two labels; sorted."""
    old = demographics.filter(F.col("age") > age_over)
    men = old.filter(F.col("gender") == "Male").select(
        "first_name", "last_name", F.lit("Old Man").alias("label"))
    women = old.filter(F.col("gender") == "Female").select(
        "first_name", "last_name", F.lit("Old Lady").alias("label"))
    paid = salary.filter(F.col("salary") >= salary_at_least).select(
        "first_name", "last_name", F.lit("Highly Paid Employee").alias("label"))
    return men.union(women).union(paid).distinct().orderBy("first_name", "last_name", "label")


def union_mixed_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """``UNION DISTINCT`` of inputs whose columns differ in type by position:
    every column is cast to text first (ANSI mode refuses to widen a string
    and an int silently)."""
    sa = a.select(*[F.col(c).cast("string").alias(f"c{i}") for i, c in enumerate(a.columns)])
    sb = b.select(*[F.col(c).cast("string").alias(f"c{i}") for i, c in enumerate(b.columns)])
    return sa.union(sb).distinct()


def group_values_in_order(df: DataFrame, key: str, order_col: str, value: str,
                          sep: str = ",") -> DataFrame:
    """Each row with the values of its key's group joined in row order
    (``order_col``), repeated on every row of the group."""
    joined = (df.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(order_col, value)))
                                  .alias("_v"))
              .select(key, F.array_join(F.transform("_v", lambda e: e[value]), sep)
                      .alias(f"grouped_{value}")))
    return df.join(joined, key)


def aggregate_numeric(df: DataFrame, key: str, fn: str = "sum") -> DataFrame:
    """``fn`` (sum, count or mean) of every numeric column per ``key``; NULL
    keys are dropped, as a pandas group-by does."""
    numeric = [f.name for f in df.schema.fields
               if f.name != key and f.dataType.typeName() in
               ("integer", "long", "short", "byte", "float", "double", "decimal")]
    agg = {"sum": F.sum, "count": F.count, "mean": F.avg}[fn]
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        *[agg(c).alias(c) for c in numeric])


def demographics_for(new_salary_rows: DataFrame) -> DataFrame:
    """What an insert trigger on the salary table adds to demographics: each
    new salary row's id and names, the other columns NULL."""
    return new_salary_rows.select(
        "employee_id", "first_name", "last_name",
        F.lit(None).cast("int").alias("age"), F.lit(None).cast("string").alias("gender"),
        F.lit(None).cast("date").alias("birth_date"))


def propagate_inserts(new_salary_rows: DataFrame, demographics: DataFrame) -> DataFrame:
    """Demographics after the trigger has run for ``new_salary_rows``."""
    added = demographics_for(new_salary_rows)
    return demographics.select(*added.columns).unionByName(added)
