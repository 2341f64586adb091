"""Tables that change: deletes with dependents, upserts by partition, and several
tables fed by one stream."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from galena.operators.references import Reference, delete_with_dependents, parents_first
from galena.plans import catalog, staff
from galena.sources.partitioned import partition_folders, read_partitions, upsert_rows
from galena.sources.tables import SCHEMAS, Tables
from galena.sources.versioned import read_latest
from galena.streaming import batches
from tests.conftest import data_dir

SHOPS = [Reference("orders", "shop", "shops", "id"), Reference("lines", "order", "orders", "id"),
         Reference("lines", "product", "products", "id")]


def test_deletes_reach_the_second_level(spark):
    tables = {
        "lines": spark.createDataFrame([(1, 10, 7), (2, 11, 7), (3, 12, 8), (4, None, 8), (5, 99, None)], "n int, order int, product int"),
        "orders": spark.createDataFrame([(10, 1), (11, 2), (12, 3), (13, None)], "id int, shop int"),
        "products": spark.createDataFrame([(7, "a"), (8, "b")], "id int, name string"),
        "shops": spark.createDataFrame([(1, True), (2, False), (3, None)], "id int, closed boolean")}
    kept = delete_with_dependents(tables, SHOPS, {"shops": F.col("closed")})
    ids = {name: sorted(r[0] for r in rows.collect()) for name, rows in kept.items()}
    assert ids == {"shops": [2, 3], "orders": [11, 12, 13], "products": [7, 8], "lines": [2, 3, 4, 5]}
    both = delete_with_dependents(tables, SHOPS, {"shops": F.col("closed"), "products": F.col("name") == "b"})
    assert sorted(r.n for r in both["lines"].collect()) == [2, 5]


def test_circular_references_are_refused():
    assert parents_first(["lines", "orders", "shops", "products"], SHOPS)[-1] == "lines"
    with pytest.raises(ValueError, match="circle"):
        parents_first(["a", "b"], [Reference("a", "x", "b", "y"), Reference("b", "x", "a", "y")])


def test_an_upsert_leaves_other_partitions_alone(spark, scratch_dir):
    part, schema = F.col("k") % 4, "k int, v string"
    upsert_rows(spark.createDataFrame([(i, "old") for i in range(40)], schema), scratch_dir, "t", ["k"], part)
    before = partition_folders(spark, scratch_dir, "t")
    upsert_rows(spark.createDataFrame([(5, "new"), (41, "new")], schema), scratch_dir, "t", ["k"], part)
    after = partition_folders(spark, scratch_dir, "t")
    assert {p for p in after if after[p] != before[p]} == {1}
    rows = {r.k: r.v for r in read_partitions(spark, scratch_dir, "t", schema).collect()}
    assert rows == {i: "new" if i in (5, 41) else "old" for i in (*range(40), 41)}
    upsert_rows(spark.createDataFrame([], schema), scratch_dir, "t", ["k"], part)
    assert partition_folders(spark, scratch_dir, "t") == after


def hire(i, name):
    """A made-up salary record."""
    return (i, "hire", name, "X", None, None, None, "Clerk", 40_000 + i, 6)


def test_hires_reach_both_tables_or_none(spark, scratch_dir, monkeypatch):
    incoming, root = f"{scratch_dir}/in", f"{scratch_dir}/out"
    personal = spark.createDataFrame([(1, "Ann", "X", 30, "F", dt.date(1990, 1, 1))], staff.PERSONAL)
    arrive = lambda *rows: spark.createDataFrame(rows, SCHEMAS["staff_records"]).coalesce(1).write.mode("append").parquet(incoming)
    columns = staff.SALARY.replace(",", "").split()[::2]
    stream = lambda: spark.readStream.schema(SCHEMAS["staff_records"]).parquet(incoming).select(*columns)
    ids = lambda name, schema: sorted(r.employee_id for r in batches.read_batches(spark, root, name, schema).collect())

    arrive(hire(1, "Ann"), hire(2, "Bo"), hire(2, "Bo"))
    staff.start_hiring(stream(), personal, root).awaitTermination()
    assert ids("salary", staff.SALARY) == [1, 2, 2] and ids("personal", staff.PERSONAL) == [2]

    arrive(hire(2, "Bo"), hire(3, "Cy"))
    with monkeypatch.context() as broken:       # the stream stops between writing the rows and listing them
        broken.setattr(batches, "write_next", lambda *_: 1 / 0)
        with pytest.raises(Exception):
            staff.start_hiring(stream(), personal, root).awaitTermination()
    assert len(glob.glob(f"{root}/rows/*/salary")) == 2
    assert ids("salary", staff.SALARY) == [1, 2, 2] and ids("personal", staff.PERSONAL) == [2]
    for _ in range(2):
        staff.start_hiring(stream(), personal, root).awaitTermination()
        assert ids("salary", staff.SALARY) == [1, 2, 2, 2, 3] and ids("personal", staff.PERSONAL) == [2, 3]


def test_a_replayed_batch_is_added_once(spark, scratch_dir):
    rows = spark.range(3)
    batches.add_batch(scratch_dir, 0, {"t": rows})
    assert batches.is_listed(spark, scratch_dir, 0) and not batches.is_listed(spark, scratch_dir, 1)
    assert batches.read_batches(spark, scratch_dir, "t", "id long").count() == 3
    assert batches.read_batches(spark, f"{scratch_dir}/none", "t", "id long").count() == 0


def test_a_delivery_gives_the_tables_of_a_full_load(spark, scratch_dir):
    t = Tables(spark, f"{data_dir()}/sf0.001")
    step, full = f"{scratch_dir}/step", f"{scratch_dir}/full"
    catalog.catalog_load(t.catalog_titles, step)
    changes = catalog.apply_delivery(t.catalog_titles_next, step)
    counts = {r.action: (r["n"], r.added, r.deleted) for r in changes.groupBy("action").agg(
        F.count("*").alias("n"), F.sum("links_added").alias("added"), F.sum("links_deleted").alias("deleted")).collect()}
    assert counts["insert"][2] == counts["delete"][1] == 0 and min(counts["insert"][1], counts["delete"][2]) > 0
    catalog.catalog_load(t.catalog_titles_next, full)
    shows = [read_latest(spark, w, "shows") for w in (step, full)]
    assert shows[0].exceptAll(shows[1]).count() == shows[1].exceptAll(shows[0]).count() == 0
    for entity, _, bridge in catalog.ENTITIES.values():
        links = [read_latest(spark, w, bridge) for w in (step, full)]
        assert links[0].count() == links[1].count() and links[0].join(shows[0], "show_id", "left_anti").count() == 0
    again = catalog.apply_delivery(t.catalog_titles_next, step)
    assert again.where("action != 'keep' OR links_added + links_deleted > 0").count() == 0
