"""Streaming jobs stopped and restarted on a growing folder give the batch result, nothing lost or repeated."""

import json
import os
import time
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from keyflow.operators import parsing, rolling
from keyflow.plans import delivery, streams, text
from keyflow.sinks.relational import upserted_table
from keyflow.sources.landing import landed_lines, read_landing_folder

from tests.feeds import SENSOR_FILE, readings_feed


def _write_feed(df, path):
    pdf = df.toPandas()
    pdf["broker_ts"] = pdf["broker_ts"].dt.tz_localize("UTC")
    pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False), path, coerce_timestamps="us")


def _feed_in_two_parts(spark, tmp_path):
    feed = readings_feed(spark, SENSOR_FILE + [("snesor_1", 1547718203, 30.0)])
    copies = feed.where(F.col("kafka_offset").isin(3, 12))
    folder = str(tmp_path / "data")
    os.makedirs(folder)
    _write_feed(feed.where(F.col("kafka_offset") <= 12), f"{folder}/sensor_feed.parquet")
    spark.createDataFrame([("snesor_1", 1.0), ("x", None)], "id string, temp double").toPandas().to_parquet(
        f"{folder}/sensor_temp.parquet"
    )
    second = feed.where(F.col("kafka_offset") > 12).unionByName(copies)
    return feed, folder, second


def test_rolling_max_stream_resumes(spark, tmp_path):
    feed, folder, second = _feed_in_two_parts(spark, tmp_path)
    base = str(tmp_path / "job")
    first = streams.rolling_max_stream(spark, folder, base=base)
    assert first.count() == 12
    _write_feed(second, f"{folder}/sensor_feed_2.parquet")
    final = streams.rolling_max_stream(spark, folder, base=base)
    got = {(r["kafka_offset"]): (r["max_ts"], r["max_temperature"]) for r in final.collect()}
    expected = {
        r["kafka_offset"]: (r["max_ts"], r["max_temperature"])
        for r in rolling.max_record_so_far(parsing.feed_readings(feed)).collect()
    }
    assert final.count() == 25
    assert got == expected


def test_raw_landing_and_upsert_streams_resume(spark, tmp_path):
    feed, folder, second = _feed_in_two_parts(spark, tmp_path)
    raw_base, upsert_base = str(tmp_path / "raw"), str(tmp_path / "upsert")
    streams.feed_consume_raw(spark, folder, base=raw_base)
    streams.latest_temp_upsert_stream(spark, folder, base=upsert_base)
    _write_feed(second, f"{folder}/sensor_feed_2.parquet")
    raw = streams.feed_consume_raw(spark, folder, base=raw_base)
    assert raw.count() == 25
    assert raw.select("kafka_partition", "kafka_offset").distinct().count() == 25
    table = sorted((tuple(r) for r in streams.latest_temp_upsert_stream(spark, folder, base=upsert_base).collect()), key=str)
    existing = spark.createDataFrame([("snesor_1", 1.0), ("x", None)], "id string, temp double")
    expected = sorted(
        (tuple(r) for r in upserted_table(existing, rolling.latest_per_sensor(parsing.feed_readings(feed))).collect()), key=str
    )
    assert table == expected
    again = sorted((tuple(r) for r in streams.latest_temp_upsert_stream(spark, folder, base=upsert_base).collect()), key=str)
    assert again == expected


def test_split_stream_and_word_totals(spark, tmp_path):
    feed, folder, second = _feed_in_two_parts(spark, tmp_path)
    _write_feed(second, f"{folder}/sensor_feed_2.parquet")
    split = streams.high_low_split_stream(spark, folder)
    counts = {r["output"]: r["count"] for r in split.groupBy("output").count().collect()}
    assert counts == {"all": 25, "high": 14, "low": 11}
    prose = spark.createDataFrame(
        [("a.txt", 1, "the cat  the"), ("a.txt", 2, ""), ("b.txt", 1, "   "), ("b.txt", 2, "The cat")],
        "file_path string, line_no long, line string",
    )
    prose.toPandas().to_parquet(f"{folder}/prose_lines.parquet")
    totals = {r["word"]: r["count"] for r in streams.word_count_stream_totals(spark, folder).collect()}
    assert totals == {"the": 2, "cat": 2, "": 2, "The": 1}
    running = sorted((r["file_path"], r["line_no"], r["token_pos"], r["count"]) for r in streams.word_running_count_stream(spark, folder).where(F.col("word") == "the").collect())
    assert running == [("a.txt", 1, 1, 1), ("a.txt", 1, 4, 2)]


def test_landing_folder_reads_real_files(spark, tmp_path):
    root = tmp_path / "landing" / "dt=2024-03-01"
    root.mkdir(parents=True)
    (root / "a.csv").write_bytes("id,timestamp,temperature\r\nsensor_1,1709251200,5.5\r\n\r\n".encode())
    (root / "b.csv").write_bytes("﻿sensor_2,1709251201,6\nsensor_3,1709251202,7".encode())
    lines = landed_lines(read_landing_folder(spark, str(tmp_path / "landing")))
    got = sorted((os.path.basename(r["file_path"]), r["line_no"], r["line"]) for r in lines.collect())
    assert got == [
        ("a.csv", 1, "id,timestamp,temperature"),
        ("a.csv", 2, "sensor_1,1709251200,5.5"),
        ("a.csv", 3, ""),
        ("b.csv", 1, "﻿sensor_2,1709251201,6"),
        ("b.csv", 2, "sensor_3,1709251202,7"),
    ]
    readings = parsing.line_readings(lines)
    assert readings.count() == 3


def test_parse_stream_resumes_into_readings_and_quarantine(spark, tmp_path):
    feed, folder, second = _feed_in_two_parts(spark, tmp_path)
    bad = spark.createDataFrame(
        [(1, 1, feed.first()["broker_ts"], None, "s,x,1")], feed.schema
    )
    _write_feed(bad, f"{folder}/sensor_feed_bad.parquet")
    base = str(tmp_path / "parse")
    streams.feed_parse_stream(spark, folder, base)
    _write_feed(second, f"{folder}/sensor_feed_2.parquet")
    streams.feed_parse_stream(spark, folder, base)
    readings = spark.read.parquet(f"{base}/readings")
    rejects = spark.read.parquet(f"{base}/rejects")
    assert readings.select("kafka_partition", "kafka_offset").distinct().count() == 25
    assert readings.count() == 25
    assert [r["reason"] for r in rejects.collect()] == ["timestamp"]
    assert readings.where(F.col("event_date") != F.to_date("event_time")).count() == 0


def test_labelled_text_stream_resumes(spark, tmp_path):
    from keyflow.sinks.text import write_text_stream
    from keyflow.sources.landing import read_text_folder

    texts = tmp_path / "texts"
    texts.mkdir()
    (texts / "a.txt").write_text("hello world\n\nbye\n")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    write_text_stream(read_text_folder(spark, str(texts), streaming=True), out, ckpt).awaitTermination()
    (texts / "b.txt").write_text("again\n")
    write_text_stream(read_text_folder(spark, str(texts), streaming=True), out, ckpt).awaitTermination()
    got = sorted(r["value"] for r in spark.read.text(out).collect())
    assert got == ["out> ", "out> again", "out> bye", "out> hello world"]


def test_native_window_minimum_stream_in_update_mode(spark, tmp_path):
    from keyflow.operators import lateness
    from keyflow.streaming.windowed import window_min_native

    feed, folder, second = _feed_in_two_parts(spark, tmp_path)
    _write_feed(second, f"{folder}/sensor_feed_2.parquet")
    readings = parsing.feed_readings(streams._feed_stream(spark, folder), dedup=False)
    seen = {}

    def keep_latest(batch, batch_id):
        for r in batch.collect():
            seen[(r["id"], r["window_start"])] = r["kafka_offset"]

    query = (
        window_min_native(readings)
        .writeStream.outputMode("update")
        .option("checkpointLocation", str(tmp_path / "native"))
        .foreachBatch(keep_latest)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    batch = lateness.window_minimum(lateness.classify(parsing.feed_readings(feed), lateness_ms=10**12))
    expected = {(r["id"], r["window_start"]): r["kafka_offset"] for r in batch.collect()}
    assert seen == expected


def test_delivery_streams_resume(spark, tmp_path):
    _, folder, second = _feed_in_two_parts(spark, tmp_path)
    texts, states, bulk = (str(tmp_path / name) for name in ("texts", "states", "bulk"))
    os.makedirs(bulk)

    def send(body, bulk=bulk):
        with open(f"{bulk}/{uuid.uuid4().hex}", "w") as f:
            f.write(body)

    def run():
        readings = streams.stream_readings(spark, folder)
        delivery.publish_reading_text(readings, lambda b: b.write.mode("append").parquet(texts), f"{texts}-progress")
        delivery.publish_warnings(readings, lambda b: b.write.mode("append").parquet(states), f"{states}-progress")
        delivery.index_readings(readings, send, f"{bulk}-progress")
        lines = [line for name in os.listdir(bulk) for line in open(f"{bulk}/{name}")]
        ids = {json.loads(line)["index"]["_id"] for line in lines[::2]}
        return spark.read.parquet(texts).count(), spark.read.parquet(states).count(), len(lines) // 2, len(ids)

    assert run() == (12, 12, 12, 12)
    _write_feed(second, f"{folder}/sensor_feed_2.parquet")
    assert run() == (25, 25, 25, 25)
    assert "(snesor_10,38.4,high temp warning)" in {r["value"] for r in spark.read.parquet(states).collect()}


def test_live_windows_count_every_reading_by_the_clock(spark, tmp_path):
    _, folder, second = _feed_in_two_parts(spark, tmp_path)
    start, base = time.time() * 1000, str(tmp_path / "live")
    assert sum(r["count"] for r in streams.processing_time_window_count_live(spark, folder, base=base).collect()) == 12
    _write_feed(second, f"{folder}/sensor_feed_2.parquet")
    rows = streams.processing_time_window_count_live(spark, folder, base=base).collect()
    assert sum(r["count"] for r in rows) == 25
    assert all(start < r["window_end_ms"] <= time.time() * 1000 + 15_000 and r["window_end_ms"] % 15_000 == 0 for r in rows)


def test_words_of_files_read_in_splits(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"so it is\r\n\nso  \n" + b"la la\n" * 1000)
    (tmp_path / "b.txt").write_bytes(b"it is so")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        counts = {r["word"]: r["count"] for r in text.word_count_of_files(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert counts == {"so": 3, "it": 2, "is": 2, "": 1, "la": 2000}
