"""Toll data: the daily batch consolidation of three flat-file layouts, and
the jobs over the toll topic.

The batch receives, per day, a CSV of vehicles, a TSV of plazas and a
fixed-width file of payments, all keyed by a shared row id. They are joined
on that id (not on line position, which files need not share) into one
record with the vehicle type upper-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galena.operators.sizing import materialize
from galena.sources.files import csv_writer, read_delimited_fields
from galena.sources.lines import side_by_side
from galena.sources.tables import SCHEMAS, Tables
from galena.sources.versioned import is_folder
from galena.streaming import toll as stream
from galena.streaming import traffic

# Field positions (1-based) kept from each layout.
VEHICLE_FIELDS = {"rowid": 1, "timestamp": 2, "vehicle_number": 3, "vehicle_type": 4}
PLAZA_FIELDS = {"rowid": 1, "axles": 5, "plaza_id": 6, "plaza_code": 7}
# The payment layout: the row id right-aligned in the first six characters,
# payment and vehicle codes in characters 59-67, split at the space. A longer
# row id moves the rest of its line to the right.
PAYMENT_ROWID_WIDTH = 6
PAYMENT_CODES_START = 59

CONSOLIDATED = ["rowid", "timestamp", "vehicle_number", "vehicle_type", "axles", "plaza_id",
                "plaza_code", "payment_code", "vehicle_code"]


def read_payment_codes(spark: SparkSession, path: str) -> DataFrame:
    rowid = F.regexp_extract("value", r"^\s*(\S+)", 1)
    moved = F.greatest(F.length(rowid) - PAYMENT_ROWID_WIDTH, F.lit(0))
    codes = F.split(F.trim(F.substring(F.col("value"), moved + PAYMENT_CODES_START, F.lit(9))), r"\s+")
    return spark.read.text(path).select(
                      rowid.alias("rowid"), F.get(codes, 0).alias("payment_code"),
                      F.get(codes, 1).alias("vehicle_code"))


def toll_consolidate(vehicles: DataFrame, plazas: DataFrame, payments: DataFrame,
                     upper_type: bool = True) -> DataFrame:
    """One record per row id present in all three inputs."""
    v = vehicles.withColumn("rowid", F.trim("rowid"))
    p = plazas.withColumn("rowid", F.trim("rowid"))
    out = v.join(p, "rowid").join(payments, "rowid")
    if upper_type:
        out = out.withColumn("vehicle_type", F.upper("vehicle_type"))
    return out.select(*CONSOLIDATED)


def toll_consolidate_files(spark: SparkSession, vehicle_csv: str, plaza_tsv: str,
                           payment_txt: str) -> DataFrame:
    return toll_consolidate(read_delimited_fields(spark, vehicle_csv, ",", VEHICLE_FIELDS),
                            read_delimited_fields(spark, plaza_tsv, "\t", PLAZA_FIELDS),
                            read_payment_codes(spark, payment_txt))


ARCHIVE_FILES = {"vehicle": "vehicle-data.csv", "plaza": "tollplaza-data.tsv", "payment": "payment-data.txt"}
CAPITALS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def consolidate_archives(lines: DataFrame) -> DataFrame:
    """One record for every line position of each toll archive, with fields from
    its three files (``delivery_id``, ``file_name``, ``line_number``, ``line``).

    Row ids restart and repeat, so only the position matches lines. Values are
    text as written, with the vehicle type in capitals; what is missing or empty
    is NULL."""
    vehicle, plaza = F.split("vehicle", ",", -1), F.split("plaza", "\t", -1)
    fields = {
        "row_id": F.get(vehicle, 0), "event_time": F.get(vehicle, 1), "vehicle_number": F.get(vehicle, 2),
        "vehicle_type": F.translate(F.get(vehicle, 3), *CAPITALS),
        "axles": F.get(plaza, 4), "plaza_id": F.get(plaza, 5), "plaza_code": F.get(plaza, 6),
        "payment_code": F.substring("payment", 59, 3), "vehicle_code": F.substring("payment", 63, 5)}
    return side_by_side(lines, ARCHIVE_FILES).select(
        "delivery_id", "line_position", *(F.nullif(value, F.lit("")).alias(name) for name, value in fields.items()))


# ------------------------------------------------------------------ the jobs

def toll_archive_load_job(spark: SparkSession, root: str) -> DataFrame:
    """The consolidated records of all archives, written as tab-separated files."""
    from galena.session import run_folder

    records = materialize(consolidate_archives(Tables(spark, root).toll_file_lines))
    csv_writer(records).option("sep", "\t").csv(f"{run_folder(spark, 'toll_archive_load', root)}/records")
    return records


def stream_parse_toll_job(spark: SparkSession, root: str) -> DataFrame:
    """Parsed messages; the rejected records are written with their raw
    value and reason."""
    from galena.sources.versioned import job_table

    good, bad = stream.parse_toll(Tables(spark, root).toll_messages)
    job_table(spark, "stream_parse_toll", root, "toll_rejects", bad)
    return good


def stream_publish_job(spark, root):
    """Parsed records encoded as message text and written to the outgoing
    topic folder (a Kafka topic in production, see ``stream.publish``)."""
    from galena.sources.versioned import job_table

    encoded = stream.encode_toll(stream.stream_parse_toll(Tables(spark, root).toll_messages))
    return job_table(spark, "stream_publish", root, "outgoing_topic", encoded)


def message_source(spark: SparkSession, root: str) -> DataFrame:
    """The message table below ``root`` as a stream."""
    table = f"{root.rstrip('/')}/toll_messages.parquet"
    if is_folder(spark, table):
        return stream.file_source(spark, table, SCHEMAS["toll_messages"])
    return stream.file_source(spark, root, SCHEMAS["toll_messages"], glob="toll_messages.parquet")


def append_messages(spark: SparkSession, root: str, job: str, with_offset: bool = False) -> DataFrame:
    """Stream the message table below ``root`` into the table of ``job`` until
    it has caught up, then read that table."""
    from galena.session import job_folder

    base = job_folder(spark, job, root)
    stream.start_table_sink(message_source(spark, root), f"{base}/table", f"{base}/rejects", f"{base}/state",
                            with_offset=with_offset).awaitTermination()
    return stream.read_sink_table(spark, f"{base}/table", with_offset)


def toll_stream_to_table_job(spark, root):
    """The topic-to-table job: every parsed message, redelivered ones too."""
    return append_messages(spark, root, "toll_stream_to_table")


def toll_traffic_report_job(spark, root):
    """The topic streamed to a table, and the hourly traffic counted from it."""
    return stream.hourly_traffic(append_messages(spark, root, "toll_traffic_report", with_offset=True))


def toll_traffic_counts_job(spark, root):
    """Hourly traffic kept up to date by the stream, without a table of messages."""
    from galena.session import job_folder

    folder = job_folder(spark, "toll_traffic_counts", root)
    traffic.start_traffic_counts(message_source(spark, root), folder).awaitTermination()
    return traffic.read_traffic(spark, folder)


def toll_rejected_messages_job(spark, root):
    """Malformed toll messages with their raw value and the failed rule."""
    return stream.parse_toll(Tables(spark, root).toll_messages)[1]
