"""The warehouse refresh from CSV files: views that follow later fact lines,
and rows set aside for breaking a rule."""

import datetime as dt
import os

from galena.operators.maintenance import check_constraints
from galena.plans import warehouse
from galena.sources.tables import read_table
from galena.sources.versioned import read_latest
from tests.conftest import data_dir


def test_every_violation_is_set_aside(spark, tmp_path):
    tables = warehouse.star_tables(spark, os.path.join(data_dir(), "odd"))
    rows = warehouse.quarantine_rows(tables, str(tmp_path))
    found = {tuple(r)[:3]: r["count"] for r in rows.groupBy("table_name", "column_name", "rule").count().collect()}
    expected = check_constraints(tables, warehouse.STAR_RULES).where("violations > 0").collect()
    assert found == {tuple(r)[:3]: r["violations"] for r in expected} and found
