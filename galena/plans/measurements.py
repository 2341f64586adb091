"""Person measurements from CSV, JSON-lines and XML files, converted from
inches and pounds to metres and kilograms.

All files of a folder are read by format (dot-files and the job's own
output excluded), unioned by column name with duplicates kept, converted,
rounded half-to-even to two decimals (the rounding of numpy), and loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galena.functions.arithmetic import round_half_even

# Conversion factors: inches to metres and pounds to kilograms.
INCH_IN_METRES = 0.0254
POUND_IN_KILOGRAMS = 0.45359237

MEASUREMENT_SCHEMA = "name string, height double, weight double"


def read_measurements(spark: SparkSession, folder: str,
                      exclude: tuple[str, ...] = ("transformed_data.csv",)) -> DataFrame:
    """(name, height, weight, source_file) from every ``*.csv``, ``*.json``
    and ``*.xml`` file of ``folder``."""
    name = F.col("_metadata.file_name")

    def keep(df: DataFrame) -> DataFrame:
        return df.filter(~name.isin(list(exclude)) & ~name.startswith(".")) \
            .withColumn("source_file", name)

    csv = keep(spark.read.schema(MEASUREMENT_SCHEMA).option("header", True)
               .option("pathGlobFilter", "*.csv").csv(folder))
    js = keep(spark.read.schema(MEASUREMENT_SCHEMA).option("pathGlobFilter", "*.json")
              .json(folder))
    xml = keep(spark.read.format("xml").option("rowTag", "person").schema(MEASUREMENT_SCHEMA)
               .option("pathGlobFilter", "*.xml").load(folder))
    return csv.unionByName(js).unionByName(xml)


def convert_measurements(df: DataFrame) -> DataFrame:
    """Heights in metres and weights in kilograms, two decimals, half-even."""
    return df.select("name",
                     round_half_even(F.col("height") * INCH_IN_METRES, 2).alias("height"),
                     round_half_even(F.col("weight") * POUND_IN_KILOGRAMS, 2).alias("weight"))


def measurements_job(spark: SparkSession, folder: str, output_csv: str,
                     table_path: str) -> DataFrame:
    """Extract, convert, and load to a CSV folder and a table. Returns the
    converted rows read back from the table."""
    converted = convert_measurements(read_measurements(spark, folder))
    converted.write.mode("errorifexists").parquet(table_path)
    loaded = spark.read.parquet(table_path)
    loaded.write.mode("errorifexists").option("header", True).csv(output_csv)
    return loaded
