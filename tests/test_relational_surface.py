"""The helpers of ``galena.plans.lessons`` on a small staff table.

The rows are made up for these tests: one id is missing between the others, one
person has no department, one is paid exactly the pivot of the raise, and two
are on either side of an age limit.
"""

import datetime as dt

import pytest

from galena.plans import lessons

PEOPLE = [
    (101, "Wren", "Abara", 41, "Female", dt.date(1983, 6, 14)),
    (102, "Tomas", "Birk", 40, "Male", dt.date(1984, 2, 28)),
    (104, "Odile", "Cruz", 23, "Female", dt.date(2001, 11, 5)),
    (105, "Sven", "Dahl", 67, "Male", None),
]
PAY = [
    (101, "Wren", "Abara", "Surveyor", 70000, 6),
    (102, "Tomas", "Birk", "Driver", 45000, 2),
    (104, "Odile", "Cruz", "Trainee", 31000, None),
    (105, "Sven", "Dahl", "Archivist", 52000, 2),
]


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame(PEOPLE, lessons.DEMOGRAPHICS_SCHEMA)


@pytest.fixture(scope="module")
def pay(spark):
    return spark.createDataFrame(PAY, lessons.SALARY_SCHEMA)


def test_pairs_skip_a_missing_id(pay):
    pairs = lessons.pair_with_next(pay).select("emp_first", "next_first").collect()
    assert sorted(map(tuple, pairs)) == [("Odile", "Sven"), ("Wren", "Tomas")]


def test_new_staff_with_ids_beyond_int_reach_the_demographics(spark, people):
    far = 2**31 + 7
    hired = spark.createDataFrame([(far, "Yara", "Ekholm", "Clerk", 40000, 1)], lessons.SALARY_SCHEMA)
    grown = lessons.propagate_inserts(hired, people)
    assert grown.schema == people.schema
    assert sorted(map(tuple, grown.collect())) == [*PEOPLE, (far, "Yara", "Ekholm", None, None, None)]


def test_union_of_text_and_numbers_drops_repeats(people, pay):
    ids, wages = people.select("employee_id", "first_name"), pay.select("employee_id", "salary")
    assert lessons.union_mixed_distinct(ids, ids).count() == 4
    assert lessons.union_mixed_distinct(ids, wages).count() == 8


def test_cohort_limits_and_double_labels(people, pay):
    assert [tuple(r) for r in lessons.labelled_cohorts(people, pay).collect()] == [
        ("Sven", "Dahl", "Old Man"), ("Wren", "Abara", "Highly Paid Employee"), ("Wren", "Abara", "Old Lady")]


def test_raise_has_no_branch_for_the_pivot(pay):
    rows = {r["first_name"]: (r["new_salary"], r["bonus"]) for r in lessons.raise_and_bonus(pay).collect()}
    assert rows["Tomas"] == (None, None)
    assert float(rows["Odile"][0]) == 33170.0 and float(rows["Sven"][0]) == 54600.0
    assert float(rows["Wren"][1]) == 7000.0


def test_numeric_sums_leave_out_missing_keys(pay):
    assert {r["dept_id"]: r["salary"] for r in lessons.aggregate_numeric(pay, "dept_id").collect()} == {
        6: 70000, 2: 97000}


def test_values_are_joined_in_row_order(spark):
    rows = spark.createDataFrame([("x", 9, "late"), ("x", 3, "early"), ("y", 1, "only")],
                                 "order_id string, pos int, product string")
    grouped = lessons.group_values_in_order(rows, "order_id", "pos", "product")
    assert {r["pos"]: r["grouped_product"] for r in grouped.collect()} == {
        9: "early,late", 3: "early,late", 1: "only"}
