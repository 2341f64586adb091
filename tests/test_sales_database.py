"""The sales database: dropped and rebuilt with stored views, whose rows are
those of the DataFrame reports."""

import datetime as dt
import os

import pytest
from galena.sources.databases import create_database, drop_database
from galena.sources.tables import read_table


def test_a_database_with_managed_tables_is_left_alone(spark, tmp_path):
    create_database(spark, "owning", str(tmp_path / "owning"))
    spark.range(3).write.saveAsTable("owning.kept")
    with pytest.raises(ValueError, match="kept"):
        drop_database(spark, "owning", str(tmp_path / "unused"))
    assert spark.table("owning.kept").count() == 3
    drop_database(spark, "never_created", str(tmp_path / "unused"))
