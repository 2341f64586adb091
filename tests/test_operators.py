"""Relational building blocks against brute-force versions on small rows
with NULLs, orphan keys, a hot key and ties."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from galena.operators.lookup import conditional_split, lookup_first, lookup_split
from galena.operators.maintenance import (Rule, check_constraints, extend_dimension,
                                          incremental_load, insert_ignore, latest_per_key,
                                          upsert_latest)
from galena.operators.ranking import dense_rank_table, rank_at_most, top_k, with_dense_ranks
from galena.operators.star import Measure, rollup_to_attributes, rollup_to_keys, rollup_to_rows
from tests.compare import assert_same_rows, rows_of

LINES_SCHEMA = "k long, o string, p long, amount int"


@pytest.fixture(scope="module")
def star(spark):
    # Key 1 is hot; keys 8 and 9 are orphans sharing order o9 and product 5.
    lines = [(1, f"o{i % 4}", i % 3, i) for i in range(40)]
    lines += [(2, "oa", 1, 5), (2, "oa", 1, 5), (3, "ob", 2, None),
              (8, "o9", 5, 7), (9, "o9", 5, 1), (9, "o8", 6, 2)]
    dim = [(1, "north", "Ann"), (2, "south", None), (3, None, "Cy"), (4, "east", "Di")]
    f = spark.createDataFrame(lines, LINES_SCHEMA)
    d = spark.createDataFrame(dim, "k long, region string, name string")
    return f, d


def brute(spark, f, d, select_sql):
    f.createOrReplaceTempView("f_t")
    d.createOrReplaceTempView("d_t")
    return spark.sql(select_sql)


def test_distinct_counts_deal_out_lines_by_their_number(spark, monkeypatch, capsys):
    monkeypatch.setattr("galena.operators.star.LINES_PER_TASK", 10, raising=False)
    lines = spark.range(300).selectExpr("id % 7 AS k", "id % 50 AS o", "id % 3 AS p", "1 AS n")
    keys = spark.range(5).selectExpr("id AS k", "'x' AS name")
    measures = [Measure("orders", "distinct", "o"), Measure("products", "distinct", "p"), Measure("n", "sum", "n")]
    report = rollup_to_rows(lines, keys, "k", ["name"], measures)
    report.explain()
    assert capsys.readouterr().out.count(", 31), REPARTITION_BY_NUM") == 2
    assert {r.k: (r.orders, r.products, r.n) for r in report.collect()} == {
        0: (43, 3, 43), 1: (43, 3, 43), 2: (43, 3, 43), 3: (43, 3, 43), 4: (43, 3, 43), None: (50, 3, 85)}


def test_rollup_to_rows_matches_join_then_group(spark, star):
    f, d = star
    got = rollup_to_rows(f, d, "k", ["region", "name"],
                         [Measure("orders", "distinct", "o"), Measure("products", "distinct", "p"),
                          Measure("total", "sum", "amount"), Measure("lines", "rows")])
    want = brute(spark, f, d, """
        SELECT d.k, d.region, d.name, count(DISTINCT f.o) AS orders, count(DISTINCT f.p) AS products,
               sum(f.amount) AS total, count(*) AS lines
        FROM f_t f LEFT JOIN d_t d ON f.k = d.k GROUP BY d.k, d.region, d.name""")
    cols = ["k", "region", "name", "orders", "products", "total", "lines"]
    assert_same_rows(rows_of([r.asDict() for r in got.collect()], cols),
                     rows_of([r.asDict() for r in want.collect()], cols))
    orphan = got.filter(F.col("k").isNull()).first()
    assert (orphan["orders"], orphan["products"], orphan["lines"]) == (2, 2, 3)


def test_rollup_to_keys_and_attributes(spark, star):
    f, d = star
    got = rollup_to_keys(f, d, "k", ["name"], [Measure("total", "sum", "amount"),
                                               Measure("first", "min", "o")])
    want = brute(spark, f, d, """SELECT d.k, d.name, sum(f.amount) AS total, min(f.o) AS first
        FROM f_t f LEFT JOIN d_t d ON f.k = d.k GROUP BY d.k, d.name""")
    cols = ["k", "name", "total", "first"]
    assert_same_rows(rows_of([r.asDict() for r in got.collect()], cols),
                     rows_of([r.asDict() for r in want.collect()], cols))
    got = rollup_to_attributes(f, d, "k", ["region"], [Measure("total", "sum", "amount")])
    want = brute(spark, f, d, """SELECT d.region, sum(f.amount) AS total
        FROM f_t f LEFT JOIN d_t d ON f.k = d.k GROUP BY d.region""")
    assert_same_rows(rows_of([r.asDict() for r in got.collect()], ["region", "total"]),
                     rows_of([r.asDict() for r in want.collect()], ["region", "total"]))


def test_dense_rank_table_matches_window(spark):
    rows = [(g, v) for g in ["a", "b", None] for v in [5, 3, 3, None, 9, 1, 9, 7]]
    df = spark.createDataFrame(rows, "g string, v int")
    got = with_dense_ranks(df, [("v", "r")], ["g"])
    want = df.withColumn("r", F.dense_rank().over(
        Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())))
    cols = ["g", "v", "r"]
    assert_same_rows(rows_of([r.asDict() for r in got.collect()], cols),
                     rows_of([r.asDict() for r in want.collect()], cols))
    asc = dense_rank_table(df, "v", "r", ascending=True)
    assert {r["v"]: r["r"] for r in asc.collect()} == {1: 1, 3: 2, 5: 3, 7: 4, 9: 5, None: 6}


def test_rank_filters_and_top_k(spark):
    df = spark.createDataFrame([("a", 10), ("b", 9), ("c", 9), ("d", 8), ("e", None)],
                               "n string, v int")
    kept = rank_at_most(df, [F.col("v").desc_nulls_last()], 2, name="r")
    assert sorted((r["n"], r["r"]) for r in kept.collect()) == [("a", 1), ("b", 2), ("c", 2)]
    dense = rank_at_most(df, [F.col("v").desc_nulls_last()], 3, name="r", dense=True)
    assert sorted(r["n"] for r in dense.collect()) == ["a", "b", "c", "d"]
    top = top_k(df, [F.col("v").desc_nulls_last(), F.col("n").asc()], 2).collect()
    assert [r["n"] for r in top] == ["a", "b"]


def test_extend_dimension_keeps_ids_and_is_idempotent(spark):
    existing = spark.createDataFrame([(1, "Drama"), (2, "Comedy")], "id int, name string")
    names = spark.createDataFrame([("comedy",), ("Action",), ("Zoo",), ("Action",)], "name string")
    key = F.lower(F.col("name"))
    out = extend_dimension(existing, names, "id", "name", match_key=key)
    got = {r["name"]: (r["id"], r["is_new"]) for r in out.collect()}
    assert got == {"Drama": (1, False), "Comedy": (2, False), "Action": (3, True), "Zoo": (4, True)}
    again = extend_dimension(out.drop("is_new"), names, "id", "name", match_key=key)
    assert again.filter("is_new").count() == 0 and again.count() == 4


def test_incremental_load(spark):
    source = spark.createDataFrame([(i, f"r{i}") for i in range(1, 11)], "id long, v string")
    target = spark.createDataFrame([(1, "r1"), (2, "r2"), (6, "r6")], "id long, v string")
    new = incremental_load(source, target, "id")
    assert sorted(r["id"] for r in new.collect()) == [7, 8, 9, 10]
    assert incremental_load(source, target.limit(0), "id").count() == 10
    after = target.unionByName(new)
    assert incremental_load(source, after, "id").count() == 0


def test_upsert_and_insert_ignore(spark):
    target = spark.createDataFrame([("s1", 1, "PG"), ("s2", 1, "R")], "id string, v int, r string")
    updates = spark.createDataFrame([("s1", 2, "TV"), ("s3", 2, "G")], "id string, v int, r string")
    merged = {r["id"]: r["r"] for r in upsert_latest(target, updates, ["id"], "v").collect()}
    assert merged == {"s1": "TV", "s2": "R", "s3": "G"}
    fresh = insert_ignore(target, updates, ["id"])
    assert [r["id"] for r in fresh.collect()] == ["s3"]
    latest = latest_per_key(spark.createDataFrame(
        [("d", dt.datetime(2024, 1, 2), 1), ("d", dt.datetime(2024, 1, 3), 2)],
        "d string, t timestamp_ntz, x int"), ["d"], "t")
    assert latest.first()["x"] == 2


def test_lookups_keep_row_counts(spark):
    rows = spark.createDataFrame([(1, "A"), (2, "B"), (3, None), (4, "Z")], "id int, name string")
    ref = spark.createDataFrame([("A", 20, "x"), ("A", 10, "y"), ("B", 5, None)],
                                "ref_name string, ref_id int, contact string")
    out = lookup_first(rows, ref, F.col("name"), "ref_name", "ref_id", ["contact"])
    got = {r["id"]: r["contact"] for r in out.collect()}
    assert got == {1: "y", 2: None, 3: None, 4: None}
    matched, rest = lookup_split(rows, ref, F.col("name"), "ref_name", "ref_id", ["contact"])
    assert matched.count() + rest.count() == rows.count() == 4
    yes, no = conditional_split(rows, F.col("name") == "A")
    assert yes.count() == 1 and no.count() == 3


def test_check_constraints_counts_every_rule(spark):
    parent = spark.createDataFrame([(1, "AX1"), (1, "AX1"), (None, "AX" + "9" * 60)],
                                   "k long, code string")
    child = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k long")
    tables = {"parent": parent, "child": child}
    rules = [Rule("parent", "k", "not_null"), Rule("parent", "k", "unique"),
             Rule("child", "k", "foreign_key", "parent", "k"),
             Rule("parent", "code", "max_length", limit=50), Rule("child", "k", "not_null")]
    got = {(r[0], r[1], r[2]): r[3] for r in check_constraints(tables, rules).collect()}
    assert got == {("parent", "k", "not_null"): 1, ("parent", "k", "unique"): 2,
                   ("child", "k", "foreign_key"): 2, ("parent", "code", "max_length"): 1,
                   ("child", "k", "not_null"): 1}


def test_keep_duplicated_keys_and_multicast(spark, tmp_path):
    from galena.operators.lookup import keep_duplicated_keys, multicast

    df = spark.createDataFrame([("o1", "A")] * 50 + [("o2", "B"), ("o3", "C"), ("o3", "D")],
                               "order_id string, product string")
    kept = keep_duplicated_keys(df, ["order_id"])
    assert kept.count() == 52 and kept.filter("order_id = 'o2'").count() == 0
    paths = [str(tmp_path / "a"), str(tmp_path / "b")]
    multicast(kept, [lambda d, p=p: d.write.parquet(p) for p in paths])
    assert [spark.read.parquet(p).count() for p in paths] == [52, 52]


def test_retention_rewrites_a_new_version(spark, tmp_path):
    import datetime as dt

    from galena.plans import warehouse
    from galena.sources.tables import SCHEMAS
    from galena.sources.versioned import versions, write_next

    rows = [(1, 1, "AX1", "A", "B", None, None, None, dt.date(1960, 5, 1), None),
            (2, 2, "AX2", "C", "D", None, None, None, dt.date(1965, 1, 1), None),
            (3, 3, "AX3", "E", "F", None, None, None, None, None)]
    write_next(spark.createDataFrame(rows, SCHEMAS["dim_customers"]), str(tmp_path), "dim_customers")
    first = warehouse.retain_customers(spark, str(tmp_path))
    assert sorted(r["customer_key"] for r in first.collect()) == [3]
    second = warehouse.retain_customers(spark, str(tmp_path))
    assert second.count() == 1 and versions(spark, str(tmp_path), "dim_customers") == [1, 2, 3]


def test_dense_ranks_do_not_depend_on_exchange_reuse(spark):
    from galena.operators.ranking import dense_rank_table

    values = spark.range(100_000).selectExpr("id * 7 % 100003 as v")
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        ranks = dense_rank_table(values, "v", "r", ascending=True)
        assert tuple(ranks.selectExpr("count(distinct r)", "min(r)", "max(r)").first()) == (100_000, 1, 100_000)
    spark.conf.unset("spark.sql.exchange.reuse")


def test_report_view_keeps_orphan_lines_that_arrive_later(spark, tmp_path):
    lines, keys = str(tmp_path / "lines"), spark.createDataFrame([(1, "one")], "k long, name string")
    spark.createDataFrame([(1, "o1")], "k long, o string").write.parquet(lines)
    report = rollup_to_rows(spark.read.parquet(lines), keys, "k", ["name"], [Measure("orders", "distinct", "o")])
    assert [tuple(r) for r in report.select("k", "orders").collect()] == [(1, 1)]
    spark.createDataFrame([(5, "o2"), (None, "o2"), (6, "o3")], "k long, o string").write.mode("append").parquet(lines)
    report = rollup_to_rows(spark.read.parquet(lines), keys, "k", ["name"], [Measure("orders", "distinct", "o")])
    assert {r["k"]: r["orders"] for r in report.collect()} == {1: 1, None: 2}
