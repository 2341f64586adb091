"""Epidemic time series: daily country reports of cases, deaths and
vaccinations, with rates and running totals.

Country rows are those with a continent; rows without one are aggregates
(the world, continents, income groups). Counts stored as text become
numbers only when they are integer text. Ratios are doubles and a zero or
NULL divisor gives NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galena.functions.arithmetic import integer_text, percent
from galena.sources.tables import Tables


def countries(deaths: DataFrame) -> DataFrame:
    return deaths.filter(F.col("continent").isNotNull())


def covid_country_series(deaths: DataFrame) -> DataFrame:
    return (countries(deaths)
            .select("location", "date", "total_cases", "new_cases", "total_deaths", "population")
            .orderBy("location", "date"))


def covid_death_rate(deaths: DataFrame, pattern: str = "%ia%") -> DataFrame:
    """Deaths as a percentage of cases per day for countries whose name
    matches ``pattern`` (SQL ``LIKE``, ignoring case)."""
    d = countries(deaths).filter(F.col("location").ilike(pattern))
    total_deaths = integer_text("total_deaths").cast("double")
    return d.select("location", "date", "total_cases", total_deaths.alias("total_deaths"),
                    percent(total_deaths, "total_cases").alias("death_percentage"))


def covid_infection_rate(deaths: DataFrame) -> DataFrame:
    return deaths.select("location", "date", "population", "total_cases",
                         percent("total_cases", "population")
                         .alias("percent_population_infected"))


def covid_peak_infection(deaths: DataFrame) -> DataFrame:
    return (deaths.groupBy("location", "population")
            .agg(F.max("total_cases").alias("highest_infection_count"),
                 F.max(percent("total_cases", "population")).alias("percent_population_infected"))
            .orderBy(F.desc("percent_population_infected")))


def covid_deaths_by_location(deaths: DataFrame) -> DataFrame:
    return (countries(deaths).groupBy("location")
            .agg(F.max(integer_text("total_deaths")).alias("total_death_count"))
            .orderBy(F.desc("total_death_count")))


def covid_deaths_by_continent(deaths: DataFrame) -> DataFrame:
    """Per continent, the death count of its worst country (a maximum, not a
    sum)."""
    return (countries(deaths).groupBy("continent")
            .agg(F.max(integer_text("total_deaths")).alias("total_death_count"))
            .orderBy(F.desc("total_death_count")))


def covid_global_totals(deaths: DataFrame) -> DataFrame:
    t = countries(deaths).agg(F.sum("new_cases").alias("total_cases"),
                              F.sum(integer_text("new_deaths")).alias("total_deaths"))
    return t.select("total_cases", F.col("total_deaths").cast("long"),
                    percent("total_deaths", "total_cases").alias("death_percentage"))


def covid_rolling_vaccinations(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Country rows joined to vaccinations on (location, date), with the
    running sum of new vaccinations per location by date (rows of one date
    share the value). The window holds one location's days."""
    d = countries(deaths).select("continent", "location", "date", "population")
    v = vaccinations.select(F.col("location").alias("_l"), F.col("date").alias("_d"),
                            integer_text("new_vaccinations").alias("new_vaccinations"))
    joined = d.join(v, (F.col("location") == F.col("_l")) & (F.col("date") == F.col("_d")))
    w = (Window.partitionBy("location").orderBy("date")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return joined.select("continent", "location", "date", "population", "new_vaccinations",
                         F.sum("new_vaccinations").over(w).alias("rolling_people_vaccinated"))


def covid_vaccinated_share(rolling: DataFrame) -> DataFrame:
    return rolling.withColumn("percent_vaccinated",
                              percent("rolling_people_vaccinated", "population"))


# ------------------------------------------------------------------ the jobs

def _d(spark, root):
    return Tables(spark, root).covid_deaths


def covid_country_series_job(spark: SparkSession, root: str) -> DataFrame:
    return covid_country_series(_d(spark, root))


def covid_death_rate_job(spark, root):
    return covid_death_rate(_d(spark, root))


def covid_infection_rate_job(spark, root):
    return covid_infection_rate(_d(spark, root))


def covid_peak_infection_job(spark, root):
    return covid_peak_infection(_d(spark, root))


def covid_deaths_by_location_job(spark, root):
    return covid_deaths_by_location(_d(spark, root))


def covid_deaths_by_continent_job(spark, root):
    return covid_deaths_by_continent(_d(spark, root))


def covid_global_totals_job(spark, root):
    return covid_global_totals(_d(spark, root))


def covid_rolling_vaccinations_job(spark, root):
    t = Tables(spark, root)
    rolling = covid_rolling_vaccinations(t.covid_deaths, t.covid_vaccinations)
    rolling.createOrReplaceTempView("percent_population_vaccinated")
    return rolling


def covid_vaccinated_share_job(spark, root):
    """Kept as a session-scoped table: written once to the shared checkpoint
    folder and registered as a temporary view."""
    from galena.operators.sizing import materialize

    t = Tables(spark, root)
    share = materialize(covid_vaccinated_share(
        covid_rolling_vaccinations(t.covid_deaths, t.covid_vaccinations)))
    share.createOrReplaceTempView("vaccinated_share")
    return share
