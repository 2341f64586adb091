"""Hourly traffic that the stream itself keeps up to date.

The stream remembers which messages it has counted, one bit for each offset, so a
redelivered message counts once however late it comes. State grows by a bit per
message instead of a row, and needs no watermark. Every batch adds what it changes
in its hours; readers sum the changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from galena.streaming.batches import add_batch, is_listed, read_batches
from galena.streaming.toll import parse_toll

OFFSETS = 8192   # messages whose bits are kept together
CHANGE = "hour long, plaza_id int, vehicle_type string, vehicles long"
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def count_new(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Messages per hour, plaza and type among those that weren't counted yet."""
    seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)) if state.exists else np.zeros(OFFSETS, np.uint8)
    for messages in arrived:
        once = messages.drop_duplicates("place")
        new = once[seen[once["place"]] == 0]
        seen[new["place"]] = 1
        if len(new):
            yield new.groupby(["hour", "plaza_id", "vehicle_type"]).size().reset_index(name="vehicles")
    state.update((np.packbits(seen).tobytes(),))


def start_traffic_counts(messages: DataFrame, root: str):
    """Count the messages of a stream that have arrived since the last run into the
    table below ``root``. A stop and restart changes nothing."""
    spark = messages.sparkSession
    parsed = parse_toll(messages)[0].select(
        F.floor(F.col("msg_offset") / OFFSETS).alias("run"), F.pmod("msg_offset", F.lit(OFFSETS)).cast("int").alias("place"),
        F.expr(f"timestampdiff(HOUR, {EPOCH}, date_trunc('HOUR', ts))").alias("hour"), "plaza_id",
        F.upper("vehicle_type").alias("vehicle_type"))
    changes = parsed.groupBy("run").applyInPandasWithState(
        count_new, CHANGE, "seen binary", "append", GroupStateTimeout.NoTimeout)

    def add(batch: DataFrame, number: int) -> None:
        if not is_listed(spark, root, number):
            each = batch.groupBy("hour", "plaza_id", "vehicle_type").agg(F.sum("vehicles").alias("vehicles"))
            add_batch(root, number, {"traffic": each})

    return (changes.writeStream.foreachBatch(add).outputMode("append").option("checkpointLocation", f"{root}/state")
            .trigger(availableNow=True).start())


def read_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles per hour, plaza and upper-cased vehicle type so far."""
    start = F.expr(f"cast(timestampadd(HOUR, hour, {EPOCH}) as timestamp_ntz)")
    return read_batches(spark, root, "traffic", CHANGE).groupBy(start.alias("hour_start"), "plaza_id", "vehicle_type").agg(
        F.sum("vehicles").alias("vehicles"))
