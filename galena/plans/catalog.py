"""Catalogue normalization: a flat title file with comma-packed list columns
becomes shows, four name dimensions (directors, cast members, countries,
genres) and four show-to-name bridges, plus the catalogue queries.

Rows are parsed once; a row whose release year is not an integer is
rejected with its reason and only that row is lost. Names are compared
ignoring case and accents (the ``UNICODE_CI_AI`` collation), one id per name
class. Bridges are built from every accepted copy of a show before shows
are deduplicated, so a repeated show keeps all its links.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galena.functions.calendar import parse_iso_date
from galena.functions.text import first_integer, fold_name, split_list, text_or_empty
from galena.operators.maintenance import extend_dimension
from galena.operators.ranking import dense_rank_table, top_k
from galena.operators.sizing import materialize
from galena.sources.tables import Tables
from galena.sources.tolerant_csv import read_csv_tolerant
from galena.sources.versioned import read_latest, write_next

TEXT_COLUMNS = ["show_id", "type", "title", "director", "cast_member", "country",
                "date_added", "release_year", "rating", "duration", "listed_in",
                "description"]

# List column of the raw file -> entity name, and the table names it loads.
ENTITIES = {
    "director": ("director", "directors", "show_directors"),
    "cast_member": ("cast_member", "cast_members", "show_cast_members"),
    "country": ("country", "countries", "show_countries"),
    "listed_in": ("genre", "genres", "show_genres"),
}

SHOW_COLUMNS = ["show_id", "type", "title", "date_added_day", "date_added_year",
                "release_year", "rating", "duration", "seasons", "description"]


def clean_fields(raw: DataFrame) -> DataFrame:
    """All twelve fields as stripped text, NULL read as empty."""
    return raw.select(*[text_or_empty(c).alias(c) for c in TEXT_COLUMNS])


def parse_titles(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(accepted rows, every copy; shows, one per id; rejects with reason).

    Accepted + rejected = input rows.
    """
    rows = clean_fields(raw)
    year_ok = F.col("release_year").rlike(r"^[+-]?[0-9]+$") & \
        F.col("release_year").try_cast("int").isNotNull()
    accepted = rows.filter(year_ok)
    rejected = rows.filter(~year_ok).withColumn(
        "reason", F.lit("release_year is not an integer"))
    added = parse_iso_date("date_added")
    number = first_integer("duration")
    typed = accepted.select(
        "show_id", "type", "title",
        F.date_format(added, "dd").alias("date_added_day"),
        F.year(added).alias("date_added_year"),
        F.col("release_year").cast("int").alias("release_year"),
        "rating",
        F.when(F.col("type") == "Movie", number).alias("duration"),
        F.when(F.col("type") == "TV Show", number).alias("seasons"),
        "description")
    # One row per show id; among repeated accepted copies the greatest row
    # wins, a deterministic choice.
    others = [c for c in SHOW_COLUMNS if c != "show_id"]
    shows = (typed.groupBy("show_id").agg(F.max(F.struct(*others)).alias("_s"))
             .select("show_id", *[F.col(f"_s.{c}").alias(c) for c in others]))
    return accepted, shows, rejected


def catalog_parse_titles(raw: DataFrame) -> DataFrame:
    return parse_titles(raw)[1]


def entity_names(accepted: DataFrame) -> DataFrame:
    """(entity, show_id, name) for every list item of every accepted row,
    all four list columns exploded from one pass over the rows."""
    lists = F.array(*[F.struct(F.lit(entity).alias("entity"), split_list(column).alias("names"))
                      for column, (entity, _, _) in ENTITIES.items()])
    per_entity = accepted.select("show_id", F.explode(lists).alias("_e"))
    return per_entity.select(F.col("_e.entity").alias("entity"), "show_id",
                             F.explode("_e.names").alias("name"))


def spelling_classes(names: DataFrame) -> DataFrame:
    """(entity, name, entity_name) for every distinct exact spelling: the
    spelling kept for its class of names equal ignoring case and accents
    (the smallest spelling of the class). Collation keys are computed on
    distinct spellings only, not on every occurrence."""
    spellings = names.select("entity", "name").distinct().withColumn("_key", fold_name("name"))
    kept = spellings.groupBy(F.col("entity").alias("_e"), F.col("_key").alias("_k")).agg(
        F.min("name").alias("entity_name"))
    joined = spellings.join(kept, (F.col("entity") == F.col("_e")) & (F.col("_key") == F.col("_k")))
    return joined.select("entity", "name", "entity_name")


def catalog_dimensions(accepted: DataFrame, classes: DataFrame | None = None) -> DataFrame:
    """(entity, entity_id, entity_name): one row per name class of each
    entity, ids 1..n in ascending order of the spelling kept (the smallest
    spelling of the class)."""
    if classes is None:
        classes = spelling_classes(entity_names(accepted))
    kept = classes.select("entity", "entity_name").distinct()
    ranked = dense_rank_table(kept, "entity_name", "entity_id", partition_by=["entity"],
                              ascending=True)
    return ranked.select("entity", "entity_id", "entity_name")


def catalog_bridges(accepted: DataFrame, dims: DataFrame) -> DataFrame:
    """(entity, show_id, entity_id, entity_name): distinct links from every
    accepted copy of a show to the dimension row of each listed name."""
    names = entity_names(accepted)
    return link_names(names, spelling_classes(names), dims)


def link_names(names: DataFrame, classes: DataFrame, dims: DataFrame,
               dims_from_classes: bool = False) -> DataFrame:
    """The links of listed ``names`` to their dimension rows.

    Occurrences meet their class by exact spelling (a binary join). A class
    meets the dimension on its kept spelling when the dimension was built
    from these classes (``dims_from_classes``), else ignoring case and
    accents, as for a dimension extended from earlier loads."""
    if dims_from_classes:
        d = dims.select(F.col("entity").alias("_e"), "entity_id",
                        F.col("entity_name").alias("_dn"))
        on = (F.col("entity") == F.col("_e")) & (F.col("entity_name") == F.col("_dn"))
        spelled = classes
    else:
        d = dims.select(F.col("entity").alias("_e"), "entity_id",
                        fold_name("entity_name").alias("_dkey"), F.col("entity_name").alias("_dn"))
        spelled = classes.withColumn("_ckey", fold_name("entity_name"))
        on = (F.col("entity") == F.col("_e")) & (F.col("_ckey") == F.col("_dkey"))
    to_id = spelled.join(d, on).select(F.col("entity").alias("_se"), F.col("name").alias("_sn"),
                                       "entity_id", F.col("_dn").alias("entity_name"))
    joined = names.join(to_id, (F.col("entity") == F.col("_se")) & (F.col("name") == F.col("_sn")))
    return joined.select("entity", "show_id", "entity_id", "entity_name").distinct()


def catalog_movies_in_range(shows: DataFrame, first_year: int = 1991,
                            last_year: int = 2000) -> DataFrame:
    return (shows.filter((F.col("type") == "Movie")
                         & F.col("release_year").between(first_year, last_year))
            .agg(F.count(F.lit(1)).alias("movie_count")))


def _joined_names(bridges: DataFrame, entity: str, shows: DataFrame, alias: str) -> DataFrame:
    linked = bridges.filter(F.col("entity") == entity).join(shows.select("show_id"), "show_id",
                                                           "left_semi")
    return linked.groupBy("show_id").agg(
        F.array_join(F.array_sort(F.collect_set("entity_name")), ", ").alias(alias))


def catalog_longest_series(shows: DataFrame, bridges: DataFrame) -> DataFrame:
    """TV shows with the most seasons (ties kept), with their countries and
    genres joined by ', '. The names are collected per show after the shows
    are chosen, one small group per show."""
    series = shows.filter(F.col("type") == "TV Show")
    top = series.select(F.max("seasons")).scalar()
    chosen = series.filter(F.col("seasons") == top).select("show_id", "title", "seasons")
    countries = _joined_names(bridges, "country", chosen, "countries")
    genres = _joined_names(bridges, "genre", chosen, "listed_in")
    return (chosen.join(countries, "show_id", "left").join(genres, "show_id", "left")
            .select("show_id", "title", "countries", "listed_in", "seasons"))


def catalog_top_cast(bridges: DataFrame, k: int = 10) -> DataFrame:
    per = (bridges.filter(F.col("entity") == "cast_member")
           .groupBy("entity_id", "entity_name")
           .agg(F.count_distinct("show_id").alias("number_of_titles")))
    return top_k(per, [F.desc("number_of_titles"), F.asc("entity_id")], k).select(
        F.col("entity_name").alias("cast_member"), "number_of_titles")


def catalog_director_in_cast(shows: DataFrame, bridges: DataFrame) -> DataFrame:
    """Movie titles whose director is also in the cast (names compared
    ignoring case and accents), with those directors' names joined by ','."""
    movies = shows.filter(F.col("type") == "Movie").select("show_id", "title")
    directors = bridges.filter(F.col("entity") == "director").select(
        "show_id", F.col("entity_name").alias("director"), fold_name("entity_name").alias("_k"))
    cast = bridges.filter(F.col("entity") == "cast_member").select(
        F.col("show_id").alias("_sid"), fold_name("entity_name").alias("_ck"))
    both = directors.join(cast, (F.col("show_id") == F.col("_sid")) & (F.col("_k") == F.col("_ck")),
                          "left_semi")
    named = both.join(movies, "show_id")
    per_title = named.groupBy("title", "director").agg(F.lit(1).alias("_one"))
    return per_title.groupBy("title").agg(
        F.array_join(F.array_sort(F.collect_list("director")), ",")
        .alias("director_who_is_also_cast"))


def catalog_genre_reload(existing: DataFrame, accepted: DataFrame) -> DataFrame:
    """Extend a genre dimension (genre_id, genre_name) with the genres of a
    new load, keeping old ids and numbering new names after the largest."""
    names = entity_names(accepted).filter(F.col("entity") == "genre") \
        .select(F.col("name").alias("genre_name"))
    return extend_dimension(existing, names, "genre_id", "genre_name",
                            match_key=fold_name("genre_name"))


# ------------------------------------------------------------------ the load

TABLE_COUNTS = "table_name string, row_count bigint"


def catalog_load(raw: DataFrame, warehouse: str) -> DataFrame:
    """Parse, build dimensions and bridges, and write the nine tables below
    ``warehouse`` (plus ``rejected_titles``). Returns (table_name,
    row_count)."""
    accepted, shows, rejected = parse_titles(raw)
    write_next(rejected, warehouse, "rejected_titles")
    return raw.sparkSession.createDataFrame(write_normalized(accepted, shows, warehouse),
                                            TABLE_COUNTS)


def catalog_file_load(spark: SparkSession, csv_path: str, warehouse: str) -> DataFrame:
    """Load the raw catalogue CSV into the nine tables below ``warehouse``.

    Records that are too short and rows that fail to parse go to
    ``rejected_records`` with their reason. The
    file's rows are read once and written before they are used. Returns (table_name,
    row_count) of all ten tables."""
    rows, short = read_csv_tolerant(spark, csv_path, TEXT_COLUMNS,
                                    header_first_field=TEXT_COLUMNS[0])
    accepted, shows, unparsed = parse_titles(materialize(rows))
    rejected = write_next(short.unionByName(unparsed, allowMissingColumns=True), warehouse,
                          "rejected_records")
    counts = write_normalized(accepted, shows, warehouse)
    return spark.createDataFrame([*counts, ("rejected_records", rejected.count())], TABLE_COUNTS)


def write_normalized(accepted: DataFrame, shows: DataFrame,
                     warehouse: str) -> list[tuple[str, int]]:
    """Write the nine tables and return their names and row counts. Shows and
    bridges are replaced; dimensions are read, extended with new names and
    written as the next version, so ids survive reloads."""
    spark = accepted.sparkSession
    counts = [("shows", write_next(shows, warehouse, "shows").count())]
    names = materialize(entity_names(accepted))
    classes = materialize(spelling_classes(names))
    fresh_dims = catalog_dimensions(accepted, classes)
    all_dims = None
    for _, (entity, dim_table, bridge_table) in ENTITIES.items():
        old = read_latest(spark, warehouse, dim_table)
        new_names = fresh_dims.filter(F.col("entity") == entity).select(
            F.col("entity_name").alias("name"))
        if old is None:
            dim = fresh_dims.filter(F.col("entity") == entity).select(
                F.col("entity_id").alias("id"), F.col("entity_name").alias("name"))
        else:
            dim = extend_dimension(old, new_names, "id", "name",
                                   match_key=fold_name("name")).drop("is_new")
        written = write_next(dim, warehouse, dim_table)
        counts.append((dim_table, written.count()))
        one = written.select(F.lit(entity).alias("entity"), F.col("id").alias("entity_id"),
                             F.col("name").alias("entity_name"))
        all_dims = one if all_dims is None else all_dims.unionByName(one)
    bridges = materialize(link_names(names, classes, all_dims))
    for _, (entity, _, bridge_table) in ENTITIES.items():
        b = bridges.filter(F.col("entity") == entity).select(
            "show_id", F.col("entity_id").alias(f"{entity}_id"))
        counts.append((bridge_table, write_next(b, warehouse, bridge_table).count()))
    return counts


def reload_dimensions(first: DataFrame, following: DataFrame, warehouse: str) -> DataFrame:
    """Load ``first`` and then ``following`` into an empty ``warehouse``.

    Returns (entity, entity_id, entity_name, is_new) for every name of either
    load; ``is_new`` marks names that only the second load brought. They take
    the ids after the first load's largest."""
    catalog_load(first, warehouse)
    spark = first.sparkSession
    before = {table: read_latest(spark, warehouse, table) for _, table, _ in ENTITIES.values()}
    catalog_load(following, warehouse)
    out = None
    for entity, table, _ in ENTITIES.values():
        known = F.coalesce(before[table].select(F.max("id")).scalar(), F.lit(0))
        one = read_latest(spark, warehouse, table).select(
            F.lit(entity).alias("entity"), F.col("id").alias("entity_id"),
            F.col("name").alias("entity_name"), (F.col("id") > known).alias("is_new"))
        out = one if out is None else out.unionByName(one)
    return out


def apply_delivery(following: DataFrame, warehouse: str) -> DataFrame:
    """Apply the next catalogue delivery to the tables below ``warehouse`` and say
    what changed: for every show, before or after, whether it was inserted, deleted
    or kept, and how many links to names it gained and lost.

    The delivery is the whole catalogue, so a show it lacks goes with all its links.
    Names keep their ids, which is what links are compared on."""
    spark = following.sparkSession

    def linked() -> DataFrame:
        """Each show, and each of its links."""
        tables = [read_latest(spark, warehouse, "shows").select("show_id", F.lit("").alias("entity"), F.lit(0).alias("id"))]
        tables += [read_latest(spark, warehouse, bridge).select("show_id", F.lit(entity).alias("entity"), F.col(f"{entity}_id").alias("id"))
                   for entity, _, bridge in ENTITIES.values()]
        return reduce(DataFrame.unionByName, tables)

    before = linked()
    catalog_load(following, warehouse)
    both = before.withColumn("change", F.lit(-1)).unionByName(linked().withColumn("change", F.lit(1)))
    changes = both.distinct().groupBy("show_id", "entity", "id").agg(F.sum("change").alias("change"))
    link, show = F.col("entity") != "", F.max(F.when(F.col("entity") == "", F.col("change")))
    return changes.groupBy("show_id").agg(
        F.when(show == 1, "insert").when(show == -1, "delete").otherwise("keep").alias("action"),
        F.count_if(link & (F.col("change") == 1)).alias("links_added"),
        F.count_if(link & (F.col("change") == -1)).alias("links_deleted"))


# ------------------------------------------------------------------ the jobs

def _accepted_and_shows(spark, root):
    raw = Tables(spark, root).catalog_titles
    accepted, shows, _ = parse_titles(raw)
    return accepted, shows


def catalog_parse_titles_job(spark: SparkSession, root: str) -> DataFrame:
    """Parsed shows; rejected rows are written apart with their reason."""
    from galena.sources.versioned import job_table

    _, shows, rejected = parse_titles(Tables(spark, root).catalog_titles)
    job_table(spark, "catalog_parse_titles", root, "rejected_titles", rejected)
    return shows


def normalized(accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dimensions, bridges) of the accepted rows. Their spelling classes are
    written once and read by both; the lists are split twice, which costs less
    than writing every listed name."""
    names = entity_names(accepted)
    classes = materialize(spelling_classes(names))
    dims = catalog_dimensions(accepted, classes)
    return dims, link_names(names, classes, dims, dims_from_classes=True)


def catalog_dimensions_job(spark, root):
    return catalog_dimensions(_accepted_and_shows(spark, root)[0])


def catalog_bridges_job(spark, root):
    accepted, _ = _accepted_and_shows(spark, root)
    return normalized(accepted)[1]


def catalog_movies_in_range_job(spark, root):
    return catalog_movies_in_range(_accepted_and_shows(spark, root)[1])


def catalog_longest_series_job(spark, root):
    accepted, shows = _accepted_and_shows(spark, root)
    return catalog_longest_series(shows, normalized(accepted)[1])


def catalog_top_cast_job(spark, root):
    accepted, _ = _accepted_and_shows(spark, root)
    return catalog_top_cast(normalized(accepted)[1])


def catalog_director_in_cast_job(spark, root):
    accepted, shows = _accepted_and_shows(spark, root)
    return catalog_director_in_cast(shows, normalized(accepted)[1])


def catalog_load_job(spark, root):
    from galena.session import job_folder

    return catalog_load(Tables(spark, root).catalog_titles,
                        job_folder(spark, "catalog_load", root))


def dimension_reload_ids_job(spark, root):
    """Both catalogue deliveries loaded one after the other into a new
    warehouse folder, with the ids that the names took."""
    from galena.session import run_folder

    t = Tables(spark, root)
    return reload_dimensions(t.catalog_titles, t.catalog_titles_next,
                             run_folder(spark, "dimension_reload_ids", root))


def catalog_rejected_titles_job(spark, root):
    """Catalogue rows the parser rejects, stripped, with their reason."""
    return parse_titles(Tables(spark, root).catalog_titles)[2]


def catalog_delta_load_job(spark, root):
    """The second catalogue delivery applied to the first, show by show."""
    from galena.session import run_folder

    t, warehouse = Tables(spark, root), run_folder(spark, "catalog_delta_load", root)
    catalog_load(t.catalog_titles, warehouse)
    return apply_delivery(t.catalog_titles_next, warehouse)
