"""Catalogue normalization on made-up titles: a bad year, a non-ISO date,
an unknown type, a repeated id with a changed rating, names differing only
by case or accents, empty list items, a trailing comma and a director who
is also cast."""

import pytest

from galena.plans import catalog
from galena.sources.tables import SCHEMAS

TITLES = [
    ("s1", "Movie", "Alpha", "Zoe Ray", "Zoé Ray, Tom Hu", "France, ", " 2020-01-05",
     "1995", "PG", "90 min", "Dramas, Comedies", "One"),
    ("s2", "TV Show", "Beta", None, "tom hu, Ann Bo", "Japan", "March 1, 2020", "2010 ",
     "TV-14", "3 Seasons", "Anime,", "Two"),
    ("s3", "TV Show", "Gamma", "", "Ann Bo", "France, Japan", "2021-02-30", "2012", "TV-MA",
     "3 Seasons", "Dramas", "Three"),
    ("s4", "Special", "Delta", "Kim Lo", " ", "Spain", None, "unknown", "G", "1 Season", "Kids", ""),
    ("s1", "Movie", "Alpha", "Zoe Ray", "Zoé Ray, Tom Hu", "France", "2020-01-05", "1995", "R",
     "90 min", "Dramas", "One"),
    ("s5", "Movie", "Alpha", "Ann Bo", "ANN BO", "Chile", "2019-07-04", "1991", "PG", "100 min",
     "comedies", "Five"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    raw = spark.createDataFrame(TITLES, SCHEMAS["catalog_titles"])
    accepted, shows, rejected = catalog.parse_titles(raw)
    return raw, accepted, shows, rejected


def test_parse_titles(parsed):
    raw, accepted, shows, rejected = parsed
    assert accepted.count() + rejected.count() == raw.count()
    assert [r["show_id"] for r in rejected.collect()] == ["s4"]
    rows = {r["show_id"]: r for r in shows.collect()}
    assert sorted(rows) == ["s1", "s2", "s3", "s5"]
    assert (rows["s1"]["duration"], rows["s1"]["seasons"]) == (90, None)
    assert (rows["s2"]["duration"], rows["s2"]["seasons"], rows["s2"]["release_year"]) == (None, 3, 2010)
    assert (rows["s1"]["date_added_day"], rows["s1"]["date_added_year"]) == ("05", 2020)
    assert rows["s2"]["date_added_day"] is None and rows["s3"]["date_added_year"] is None


def test_dimensions_fold_case_and_accents(parsed):
    _, accepted, _, _ = parsed
    dims = catalog.catalog_dimensions(accepted)
    by = {}
    for r in dims.collect():
        by.setdefault(r["entity"], []).append((r["entity_id"], r["entity_name"]))
    assert sorted(n for _, n in by["cast_member"]) == ["ANN BO", "Tom Hu", "Zoé Ray"]
    assert len(by["genre"]) == 3
    for rows in by.values():
        assert sorted(i for i, _ in rows) == list(range(1, len(rows) + 1))
    assert sorted(n for _, n in by["country"]) == ["Chile", "France", "Japan"]


def test_bridges_movies_and_queries(parsed):
    _, accepted, shows, _ = parsed
    dims = catalog.catalog_dimensions(accepted)
    bridges = catalog.catalog_bridges(accepted, dims)
    cast = bridges.filter("entity = 'cast_member'")
    assert cast.count() == 6
    assert bridges.filter("entity = 'genre' AND show_id = 's1'").count() == 2
    assert catalog.catalog_movies_in_range(shows).first()["movie_count"] == 2
    longest = {r["show_id"]: r for r in catalog.catalog_longest_series(shows, bridges).collect()}
    assert sorted(longest) == ["s2", "s3"]
    assert longest["s3"]["countries"] == "France, Japan" and longest["s3"]["seasons"] == 3
    both = {r["title"]: r["director_who_is_also_cast"]
            for r in catalog.catalog_director_in_cast(shows, bridges).collect()}
    assert both == {"Alpha": "Ann Bo,Zoe Ray"}
    top = catalog.catalog_top_cast(bridges, k=2).collect()
    assert [r["number_of_titles"] for r in top] == [3, 2]


def test_genre_reload_keeps_ids(spark, parsed):
    _, accepted, _, _ = parsed
    existing = spark.createDataFrame([(1, "Dramas"), (2, "Comedies")], "genre_id int, genre_name string")
    out = catalog.catalog_genre_reload(existing, accepted)
    got = {r["genre_name"]: (r["genre_id"], r["is_new"]) for r in out.collect()}
    assert got == {"Dramas": (1, False), "Comedies": (2, False), "Anime": (3, True)}
    again = catalog.catalog_genre_reload(out.drop("is_new"), accepted)
    assert again.filter("is_new").count() == 0


def test_catalog_load_twice_keeps_ids(spark, parsed, tmp_path):
    raw, _, _, _ = parsed
    first = {r[0]: r[1] for r in catalog.catalog_load(raw, str(tmp_path)).collect()}
    ids1 = {r["name"]: r["id"] for r in spark.read.parquet(str(tmp_path / "cast_members" / "v1")).collect()}
    second = {r[0]: r[1] for r in catalog.catalog_load(raw, str(tmp_path)).collect()}
    ids2 = {r["name"]: r["id"] for r in spark.read.parquet(str(tmp_path / "cast_members" / "v2")).collect()}
    assert first == second and ids1 == ids2
    assert first["shows"] == 4 and first["show_cast_members"] == 6
    assert spark.read.parquet(str(tmp_path / "rejected_titles" / "v1")).count() == 1


# Made up for the test: quoted commas, quotes and a line break, an empty last
# field, a record that is too short, one that is too long, and a bad year.
RAW_FILE = """show_id,type,title,director,cast_member,country,date_added,release_year,rating,duration,listed_in,description

m1,Movie,"Up, ""Down""\nand Out",Léa Ry,"Léa Ry,Tom Hu",Chile,2020-01-05,1999,PG,90 min,Dramas,
m2,Special,Short,Ann Bo,Tom Hu,Chile,2020-01-05,1999,PG,90 min,Dramas
m3,TV Show,Long,Ann Bo,LEA RY,Japan,2020-01-05,2001,PG,2 Seasons,Kids,Text,x
m4,Movie,Undated,Kim Lo,,Spain,2020-01-05,unknown,PG,80 min,Kids,Text
"""


def test_file_load_keeps_good_records_and_ids(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(RAW_FILE, encoding="latin-1")
    warehouse = str(tmp_path / "warehouse")
    runs = [dict(map(tuple, catalog.catalog_file_load(spark, str(tmp_path / "raw.csv"), warehouse).collect()))
            for _ in range(2)]
    assert runs[0] == runs[1]
    assert runs[0] == {"shows": 2, "directors": 2, "cast_members": 2, "countries": 2, "genres": 2,
                       "show_directors": 2, "show_cast_members": 3, "show_countries": 2,
                       "show_genres": 2, "rejected_records": 2}
    shows = {r["show_id"]: r["title"] for r in spark.read.parquet(f"{warehouse}/shows/v2").collect()}
    assert shows == {"m1": 'Up, "Down"\nand Out', "m3": "Long"}
    first, second = (sorted(map(tuple, spark.read.parquet(f"{warehouse}/cast_members/v{v}").collect()))
                     for v in (1, 2))
    assert first == second
    reasons = {r["reason"] for r in spark.read.parquet(f"{warehouse}/rejected_records/v1").collect()}
    assert reasons == {"fewer than 12 fields", "release_year is not an integer"}
