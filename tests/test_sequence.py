"""Positions and running sums over a global order, and lines by their place in
a file, against plain Python."""

import os
import random

import pytest
from pyspark.sql import functions as F

from galena.operators.sequence import number_rows
from galena.plans.toll import consolidate_archives
from galena.sources.lines import read_numbered_lines


@pytest.mark.parametrize("keys", [[], ["team"]])
def test_running_sums_equal_a_plain_loop(spark, keys):
    draw = random.Random(2)
    rows = [(i, draw.choice(["a", "a", "a", "b", None]), draw.choice([None, 3, -7, 10**12])) for i in range(500)]
    df = spark.createDataFrame(draw.sample(rows, len(rows)), "id long, team string, amount long")
    got = {r.id: (r.position, r.total) for r in number_rows(df, [F.col("id").desc()], keys, sums={"total": "amount"}).collect()}
    seen, want = {}, {}
    for i, team, amount in reversed(rows):
        n, total = seen.get(team if keys else 0, (0, 0))
        seen[team if keys else 0] = want[i] = (n + 1, total + (amount or 0))
    assert got == want
    assert number_rows(df.limit(0), [F.col("id")], keys).count() == 0


def test_no_task_takes_more_than_its_range(spark):
    numbered = number_rows(spark.range(20_000), [F.col("id")], position="n")
    assert numbered.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 20_000
    assert numbered.where("n != id + 1").count() == 0


def test_files_are_joined_line_by_line(spark, scratch_dir):
    """Made-up toll files with equal lines, in several splits, one ending early."""
    n = 4000
    files = {"vehicle-data.csv": ["7,noon,12,car,2,VC"] * n, "tollplaza-data.tsv": ["\t".join("abcd2") + f"\t{i}\tP" for i in range(n)],
             "payment-data.txt": ["x" * 58 + f"PT{i % 10} V{i}" for i in range(n - 1)] + ["x" * 60], "notes.txt": ["skip"]}
    for name, lines in files.items():
        with open(os.path.join(scratch_dir, name), "w") as out:
            out.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = read_numbered_lines(spark, scratch_dir).withColumn("delivery_id", F.lit(1))
        records = {r.line_position: r for r in consolidate_archives(lines).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(records) == list(range(1, n + 1))
    assert all(r.vehicle_type == "CAR" and r.plaza_id == str(i - 1) for i, r in records.items())
    assert all(records[i].payment_code == f"PT{(i - 1) % 10}" and records[i].vehicle_code == f"V{i - 1}" for i in range(1, n))
    assert records[n].payment_code == "xx" and records[n].vehicle_code is None
