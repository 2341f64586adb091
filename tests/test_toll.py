"""Toll messages: the parser's rules, batch and stream agreement, restart
without duplicates, the message encoding round trip, and the batch
consolidation of three file layouts."""

import datetime as dt

from pyspark.sql import functions as F

from galena.plans import toll
from galena.sources.tables import SCHEMAS
from galena.streaming import toll as stream
from galena.streaming import traffic

# Made-up messages: good ones, a single-digit day, wrong field counts, an
# impossible date, a non-integer id, an empty value and a redelivery.
MESSAGES = [
    (0, 0, dt.datetime(2024, 3, 1, 0, 41), "Fri Mar  1 00:40:51 2024,9463271,car,4002"),
    (1, 1, dt.datetime(2024, 3, 1, 1, 0), "Sun Mar 10 23:05:09 2024,11,Truck,4010"),
    (2, 2, dt.datetime(2024, 3, 1, 1, 1), "Fri Mar  1 00:40:51 2024,5,van"),
    (3, 0, dt.datetime(2024, 3, 1, 1, 2), "Fri Mar  1 00:40:51 2024,5,van,4001,x"),
    (4, 1, dt.datetime(2024, 3, 1, 1, 3), "Fri Feb 30 00:40:51 2024,5,van,4001"),
    (5, 2, dt.datetime(2024, 3, 1, 1, 4), "Fri Mar  1 00:40:51 2024,5x,van,4001"),
    (6, 0, dt.datetime(2024, 3, 1, 1, 5), ""),
    (1, 1, dt.datetime(2024, 3, 1, 2, 0), "Sun Mar 10 23:05:09 2024,11,Truck,4010"),
]


def frame(spark):
    return spark.createDataFrame(MESSAGES, SCHEMAS["toll_messages"])


def test_parse_rules(spark):
    good, bad = stream.parse_toll(frame(spark))
    rows = sorted(tuple(r) for r in good.collect())
    assert rows == [(0, dt.datetime(2024, 3, 1, 0, 40, 51), 9463271, "car", 4002),
                    (1, dt.datetime(2024, 3, 10, 23, 5, 9), 11, "Truck", 4010),
                    (1, dt.datetime(2024, 3, 10, 23, 5, 9), 11, "Truck", 4010)]
    reasons = {r["msg_offset"]: r["reason"] for r in bad.collect()}
    assert reasons == {2: "field count", 3: "field count", 4: "bad date", 5: "bad number",
                       6: "field count"}
    assert good.count() + bad.count() == len(MESSAGES)


def test_encoding_round_trip(spark):
    parsed = stream.stream_parse_toll(frame(spark))
    encoded = stream.encode_toll(parsed)
    assert encoded.filter("msg_offset = 0").first()["value"] == MESSAGES[0][3]
    again = stream.stream_parse_toll(encoded)
    cols = ["msg_offset", "ts", "vehicle_id", "vehicle_type", "plaza_id"]
    assert sorted(map(tuple, again.select(cols).collect())) == \
        sorted(map(tuple, parsed.select(cols).collect()))


def test_stream_equals_batch_and_restart_adds_nothing(spark, tmp_path):
    src = tmp_path / "topic"
    frame(spark).write.parquet(str(src / "part1"))
    base = tmp_path / "job"
    paths = (str(base / "table"), str(base / "rejects"), str(base / "state"))
    source = stream.file_source(spark, str(src / "part1"), SCHEMAS["toll_messages"])
    stream.start_table_sink(source, *paths).awaitTermination()
    first = stream.read_sink_table(spark, paths[0]).count()
    stream.start_table_sink(source, *paths).awaitTermination()
    table = stream.read_sink_table(spark, paths[0])
    assert table.count() == first == 3
    batch = stream.stream_parse_toll(frame(spark)).drop("msg_offset")
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, batch.collect()))
    assert spark.read.parquet(paths[1]).count() == 5


def test_consolidate_joins_on_row_id(spark, tmp_path):
    vehicles = ["12345678,Fri Mar  1 00:42:00 2024,LONG1,van,2,VC003",
                "3,Fri Mar  1 00:40:51 2024,ABC1,car,2,VC001",
                "1,Fri Mar  1 00:41:00 2024,XYZ9,truck,4,VC002"]
    plazas = ["12345678\tFri Mar  1 00:42:00 2024\tLONG1\tvan\t2\t4001\tPC9",
              "1\tFri Mar  1 00:41:00 2024\tXYZ9\ttruck\t4\t4002\tPC7",
              "3\tFri Mar  1 00:40:51 2024\tABC1\tcar\t2\t4003\tPC8"]
    pay = [("12345678 Fri Mar  1 00:42:00 2024 LONG1 4001".ljust(60) + "PTP VC003"),
           ("     1 Fri Mar  1 00:41:00 2024 XYZ9 4002".ljust(58) + "PTE VC002"),
           ("     3 Fri Mar  1 00:40:51 2024 ABC1 4003".ljust(58) + "PTC VC001")]
    for name, lines in [("v.csv", vehicles), ("p.tsv", plazas), ("f.txt", pay)]:
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    out = toll.toll_consolidate_files(spark, str(tmp_path / "v.csv"), str(tmp_path / "p.tsv"),
                                      str(tmp_path / "f.txt"))
    rows = {r["rowid"]: r for r in out.collect()}
    assert rows["1"]["vehicle_type"] == "TRUCK" and rows["1"]["plaza_id"] == "4002"
    assert (rows["3"]["payment_code"], rows["3"]["vehicle_code"]) == ("PTC", "VC001")
    assert (rows["12345678"]["payment_code"], rows["12345678"]["vehicle_code"]) == ("PTP", "VC003")
    assert out.columns == toll.CONSOLIDATED
    assert out.filter(F.col("axles").isNull()).count() == 0


def test_stream_resumes_with_new_files_only(spark, tmp_path):
    src = tmp_path / "topic"
    schema = SCHEMAS["toll_messages"]
    spark.createDataFrame(MESSAGES[:2], schema).write.parquet(str(src / "f1"))
    base = tmp_path / "job"
    paths = (str(base / "table"), str(base / "rejects"), str(base / "state"))

    def run():
        source = stream.file_source(spark, str(src) + "/*", schema, max_files_per_trigger=1)
        stream.start_table_sink(source, *paths).awaitTermination()
        return stream.read_sink_table(spark, paths[0]).count()

    assert run() == 2
    spark.createDataFrame(MESSAGES[7:], schema).write.parquet(str(src / "f2"))
    assert run() == 3
    assert run() == 3
    table = stream.read_sink_table(spark, paths[0])
    batch = stream.stream_parse_toll(spark.read.schema(schema).parquet(str(src) + "/*"))
    assert sorted(map(tuple, table.collect())) == \
        sorted(map(tuple, batch.drop("msg_offset").collect()))


def test_table_job_reads_every_part_file_once(spark, tmp_path):
    table = tmp_path / "gold" / "toll_messages.parquet"
    frame(spark).repartition(4).write.parquet(str(table))
    for _ in range(2):
        assert toll.toll_stream_to_table_job(spark, str(tmp_path / "gold")).count() == 3


def test_redelivered_messages_count_once_in_hourly_traffic(spark):
    traffic = stream.hourly_traffic(stream.stream_parse_toll(frame(spark)))
    assert sorted(map(tuple, traffic.collect())) == [
        (dt.datetime(2024, 3, 1, 0), 4002, "CAR", 1), (dt.datetime(2024, 3, 10, 23), 4010, "TRUCK", 1)]


def test_a_new_file_changes_only_its_hours(spark, tmp_path):
    schema, topic, root = SCHEMAS["toll_messages"], str(tmp_path / "topic"), str(tmp_path / "job")
    at = dt.datetime(2024, 3, 9)

    def arrive(*messages):
        """Made-up messages of one plaza: offset and hour."""
        rows = [(n, 0, at, f"Fri Mar  1 {hour:02d}:10:00 2024,5,car,4000") for n, hour in messages]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(topic)
        traffic.start_traffic_counts(spark.readStream.schema(schema).parquet(topic), root).awaitTermination()
        return {r.hour_start.hour: r.vehicles for r in traffic.read_traffic(spark, root).collect()}

    assert arrive((1, 7), (2, 7), (2, 7), (9000, 8)) == {7: 2, 8: 1}
    assert arrive((2, 7), (9000, 8), (9001, 8), (3, 9)) == {7: 2, 8: 2, 9: 1}
    changed = {r.hour % 24 for r in spark.read.parquet(f"{root}/rows/1-*/traffic").collect()}
    assert changed == {8, 9}
    traffic.start_traffic_counts(spark.readStream.schema(schema).parquet(topic), root).awaitTermination()
    assert {r.hour_start.hour: r.vehicles for r in traffic.read_traffic(spark, root).collect()} == {7: 2, 8: 2, 9: 1}
