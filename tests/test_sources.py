"""Readers and writers: CSV typed on load, a folder with dot-files and an
earlier output excluded, JSON lines, XML records, fixed-width and delimited
text, the tolerant reader, measurement conversion, the star-schema load and
the product dimension build, and versioned tables."""

import datetime as dt

import pytest

from galena.plans import measurements
from galena.sources import versioned
from galena.sources.tolerant_csv import read_csv_tolerant


def test_csv_json_xml_union_and_conversion(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,height,weight\nIda,60.0,100.0\nPer,80.0,200.0\n")
    (tmp_path / "b.json").write_text('{"name":"Lux","height":50.5,"weight":90.5}\n'
                                     '{"name":"Ida","height":60.0,"weight":100.0}\n')
    (tmp_path / "c.xml").write_text("<people><person><name>Mo</name><height>77.0</height>"
                                    "<weight>181.5</weight></person></people>")
    (tmp_path / ".hidden.csv").write_text("name,height,weight\nZed,1,1\n")
    (tmp_path / "transformed_data.csv").write_text("name,height,weight\nOld,1,1\n")
    people = measurements.read_measurements(spark, str(tmp_path))
    assert people.count() == 5
    got = {(r["name"], r["height"], r["weight"])
           for r in measurements.convert_measurements(people).collect()}
    assert ("Ida", 1.52, 45.36) in got
    out = measurements.measurements_job(spark, str(tmp_path), str(tmp_path / "out_csv"),
                                        str(tmp_path / "out_table"))
    assert out.count() == 5


def test_tolerant_csv(spark, tmp_path):
    # Made-up rows: a header, a blank line, a quoted comma and newline, a
    # short record, a long record and a Latin-1 character.
    text = ('id,a,b\n\n1,"x, y","multi\nline"\n2,short\n3,p,q,extra\n5,,\n6,,,\n4,caf\xe9,z\n')
    (tmp_path / "t.csv").write_bytes(text.encode("latin-1"))
    rows, rejects = read_csv_tolerant(spark, str(tmp_path / "t.csv"), ["id", "a", "b"],
                                      header_first_field="id")
    got = {r["id"]: (r["a"], r["b"]) for r in rows.collect()}
    assert got == {"1": ("x, y", "multi\nline"), "3": ("p", "q"), "4": ("café", "z"), "5": ("", ""), "6": ("", "")}
    assert [r["field_count"] for r in rejects.collect()] == [2]


def test_versioned_tables(spark, tmp_path):
    assert versioned.read_latest(spark, str(tmp_path), "t") is None
    versioned.write_next(spark.range(3), str(tmp_path), "t")
    versioned.write_next(spark.range(5), str(tmp_path), "t")
    assert versioned.versions(spark, str(tmp_path), "t") == [1, 2]
    assert versioned.read_latest(spark, str(tmp_path), "t").count() == 5


def test_catalog_listing_and_inline_rows(spark):
    from galena.sources.catalog_meta import catalog_columns, catalog_tables

    spark.sql("SELECT * FROM VALUES (1, 'a'), (2, NULL) AS t(id, name)") \
        .createOrReplaceTempView("inline_t")
    names = [r["name"] for r in catalog_tables(spark).collect()]
    assert "inline_t" in names
    cols = {r["name"]: (r["type"], r["max_length"])
            for r in catalog_columns(spark, "inline_t", {"name": 50}).collect()}
    assert cols == {"id": ("int", None), "name": ("string", 50)}


def test_interrupted_version_does_not_block_the_next(spark, tmp_path):
    (tmp_path / "t" / "v1").mkdir(parents=True)
    versioned.write_next(spark.range(2), str(tmp_path), "t")
    assert versioned.versions(spark, str(tmp_path), "t") == [2]
