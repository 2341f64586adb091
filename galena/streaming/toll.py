"""The toll topic: messages ``<ctime>,<vehicle id>,<vehicle type>,<plaza id>``
parsed into rows and appended to a table.

One parsing function serves the batch table and the stream, so both give
the same rows. The stream is stateless: no watermark or aggregation, late
records are appended like others. Malformed records go to a reject table
instead of stopping the job. Both outputs go through Spark's file sink: its
commit log and the checkpointed source offsets make a restart neither lose
nor repeat records, without deleting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galena.functions.calendar import ctime_from_tokens, ctime_tokens, format_ctime

PARSED_COLUMNS = ["msg_offset", "ts", "vehicle_id", "vehicle_type", "plaza_id"]


def _int_field(c):
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("int"))


def parse_fields(messages: DataFrame) -> DataFrame:
    """Messages with a ``_r`` struct of parsed fields and its ``_reason``
    (NULL when the record passes every rule: exactly four fields, a strict
    ctime date, integer vehicle and plaza ids)."""
    value = F.coalesce(F.col("value").cast("string"), F.lit(""))
    # Each intermediate array is its own column, computed once per record.
    s1 = messages.select("*", F.split(value, ",", -1).alias("_parts"))
    s2 = s1.select("*", F.trim(F.get("_parts", 0)).alias("_ctime"))
    s3 = s2.select("*", ctime_tokens("_ctime").alias("_tok"))
    s4 = s3.select("*", F.split(F.get("_tok", 3), ":", -1).alias("_clock"))
    parsed = F.struct(ctime_from_tokens("_ctime", "_tok", "_clock").alias("ts"),
                      _int_field(F.trim(F.get("_parts", 1))).alias("vehicle_id"),
                      F.get("_parts", 2).alias("vehicle_type"),
                      _int_field(F.trim(F.get("_parts", 3))).alias("plaza_id"))
    step = s4.select(*messages.columns,
                     F.when(F.size("_parts") == 4, parsed).alias("_r"))
    reason = (F.when(F.col("_r").isNull(), "field count")
              .when(F.col("_r.ts").isNull(), "bad date")
              .when(F.col("_r.vehicle_id").isNull() | F.col("_r.plaza_id").isNull(),
                    "bad number"))
    return step.select("*", reason.alias("_reason"))


def parse_toll(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, rejected records with their raw value and reason);
    works on a batch or a streaming DataFrame.

    Each output keeps its rows with a generator over a zero- or one-element
    array, so the parse runs once per record instead of once in a filter and
    again in the projection.
    """
    p = parse_fields(messages)
    keep = F.explode(F.when(F.col("_reason").isNull(),
                            F.array(F.struct("msg_offset", "_r"))))
    good = p.select(keep.alias("_g")).select(
        F.col("_g.msg_offset").alias("msg_offset"),
        *[F.col(f"_g._r.{c}").alias(c) for c in PARSED_COLUMNS[1:]])
    drop = F.explode(F.when(F.col("_reason").isNotNull(),
                            F.array(F.struct("msg_offset", "value", "_reason"))))
    bad = p.select(drop.alias("_b")).select(
        F.col("_b.msg_offset").alias("msg_offset"), F.col("_b.value").alias("value"),
        F.col("_b._reason").alias("reason"))
    return good, bad


def stream_parse_toll(messages: DataFrame) -> DataFrame:
    return parse_toll(messages)[0]


def encode_toll(parsed: DataFrame) -> DataFrame:
    """Parsed records back to message text: ctime, vehicle id, type, plaza.
    Parsing the value again gives the same record."""
    value = F.concat_ws(",", format_ctime("ts"), F.col("vehicle_id").cast("string"),
                        F.col("vehicle_type"), F.col("plaza_id").cast("string"))
    return parsed.select("msg_offset", value.alias("value"))


def publish(encoded: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write encoded records to a Kafka topic, keyed by offset."""
    (encoded.select(F.col("msg_offset").cast("string").alias("key"), "value")
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def kafka_source(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """The topic as a stream of (msg_offset, topic_partition, received_at,
    value) with no consumer group: progress lives in the query checkpoint."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return raw.select(F.col("offset").alias("msg_offset"),
                      F.col("partition").alias("topic_partition"),
                      F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
                      F.col("value").cast("string").alias("value"))


def file_source(spark: SparkSession, folder: str, schema: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet message files of ``folder`` (those matching ``glob``) as a
    stream; new files are new messages."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


class StreamingJob:
    """The queries of one streaming job, awaited or stopped together."""

    def __init__(self, queries):
        self.queries = list(queries)

    def awaitTermination(self):
        for q in self.queries:
            q.awaitTermination()

    def stop(self):
        for q in self.queries:
            q.stop()


def start_table_sink(messages: DataFrame, table_path: str, reject_path: str,
                     checkpoint: str, available_now: bool = True,
                     with_offset: bool = False) -> StreamingJob:
    """Start the append job: parsed rows to ``table_path`` and rejects to
    ``reject_path``, each through Spark's file sink, whose commit log makes
    every micro-batch appear exactly once even when a batch is replayed
    after a failure; readers of the folders see committed batches only.
    ``with_offset`` keeps the message offset, by which redelivered messages
    can be told apart."""
    good, bad = parse_toll(messages)
    outputs = [(good if with_offset else good.drop("msg_offset"), table_path, "table"),
               (bad, reject_path, "rejects")]
    queries = []
    for df, path, name in outputs:
        writer = (df.writeStream.format("parquet").option("path", path)
                  .option("checkpointLocation", f"{checkpoint}/{name}").outputMode("append"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return StreamingJob(queries)


def read_sink_table(spark: SparkSession, table_path: str, with_offset: bool = False) -> DataFrame:
    """The appended table, committed batches only."""
    schema = "ts timestamp_ntz, vehicle_id int, vehicle_type string, plaza_id int"
    return (spark.read.schema(f"msg_offset bigint, {schema}" if with_offset else schema)
            .parquet(table_path))


def hourly_traffic(parsed: DataFrame) -> DataFrame:
    """Messages per hour of their own time stamp, plaza and upper-cased vehicle
    type. Redelivered messages share an offset and count once. Counting from
    the appended table rather than in the stream needs no watermark, so no
    late message is dropped and no state grows with the topic."""
    once = parsed.groupBy("msg_offset").agg(
        F.min(F.struct("ts", "plaza_id", "vehicle_type")).alias("_m"))
    ts = F.col("_m.ts")
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0))
    return once.groupBy(hour.alias("hour_start"), F.col("_m.plaza_id").alias("plaza_id"),
                        F.upper("_m.vehicle_type").alias("vehicle_type")).agg(
        F.count(F.lit(1)).alias("vehicles"))
