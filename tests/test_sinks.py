"""Sink writers with stand-in clients: a file-backed hash and index, and an SQLite table."""

import json
import os
import sqlite3

from pyspark.sql import functions as F

from keyflow.operators import parsing
from keyflow.operators.rolling import latest_per_sensor
from keyflow.sinks import keyvalue, relational, search, text, topic

from tests.feeds import SENSOR_FILE, readings_feed


class FileHash:
    """A stand-in key-value client: every executed HSET is appended to a file."""

    def __init__(self, path):
        self.path = path

    def pipeline(self):
        return self

    def hset(self, key, field, value):
        self.pending = getattr(self, "pending", []) + [(key, field, value)]

    def execute(self):
        with open(self.path, "a") as f:
            for item in self.pending:
                f.write(json.dumps(item) + "\n")
        self.pending = []

    def close(self):
        pass


def _hash_state(path):
    state = {}
    for line in open(path):
        key, field, value = json.loads(line)
        state[(key, field)] = value
    return state


def test_hash_sink_keeps_last_arrival_and_replays_cleanly(spark, tmp_path):
    readings = parsing.feed_readings(readings_feed(spark, SENSOR_FILE + [("snesor_6", 10, 1.0e7)]))
    fields = keyvalue.hash_fields(readings)
    path = str(tmp_path / "hash.jsonl")
    keyvalue.write_hash(fields, lambda: FileHash(path), batch_size=2)
    first = _hash_state(path)
    assert first == {
        ("senor_temp", "snesor_1"): "34.21",
        ("senor_temp", "snesor_6"): "1.0E7",
        ("senor_temp", "snesor_7"): "6.7",
        ("senor_temp", "snesor_10"): "38.4",
    }
    keyvalue.write_hash(fields, lambda: FileHash(path))
    assert _hash_state(path) == first


def test_bulk_search_documents(spark, tmp_path):
    readings = parsing.feed_readings(readings_feed(spark, SENSOR_FILE))
    docs = search.search_documents(readings)
    first = docs.where(F.col("kafka_offset") == 1).first()
    assert (first["id"], first["temp"], first["timestamp"]) == ("snesor_1", "5.2", "1547717201")
    out = str(tmp_path / "bulk")
    os.makedirs(out)

    def send(body, out=out):
        import uuid

        with open(f"{out}/{uuid.uuid4().hex}", "w") as f:
            f.write(body)

    search.write_bulk(search.with_document_id(docs), send, batch_size=5)
    lines = [line for name in os.listdir(out) for line in open(f"{out}/{name}").read().splitlines()]
    actions = [json.loads(line) for line in lines[0::2]]
    sources = [json.loads(line) for line in lines[1::2]]
    assert len(sources) == 24
    assert all(a["index"]["_index"] == "senor" and a["index"]["_type"] == "readingdata" for a in actions)
    assert {"id": "snesor_1", "temp": "5.2", "timestamp": "1547717201"} in sources


def test_topic_payloads(spark):
    readings = parsing.feed_readings(readings_feed(spark, SENSOR_FILE))
    text_of = {r["kafka_offset"]: r["value"] for r in topic.reading_messages(readings).collect()}
    assert text_of[1] == "SensorReading{id='snesor_1', timestamp=1547717201, temperature=5.2}"
    status_of = {r["kafka_offset"]: r["value"] for r in topic.status_messages(readings).collect()}
    assert status_of[4] == "(snesor_10,38.4,high temp warning)"
    assert status_of[1] == "(snesor_1,normal)"


def test_relational_upsert_table_and_merge(spark, tmp_path):
    existing = spark.createDataFrame(
        [("snesor_1", 1.0), ("snesor_1", 2.0), ("other", None), ("snesor_7", 3.0)], "id string, temp double"
    )
    readings = parsing.feed_readings(readings_feed(spark, SENSOR_FILE + [("snesor_6", 20, 2.0), ("snesor_6", 10, 3.0)]))
    latest = latest_per_sensor(readings)
    expected = sorted(
        [("snesor_1", 34.21), ("snesor_1", 34.21), ("other", None), ("snesor_7", 6.7), ("snesor_6", 3.0), ("snesor_10", 38.4)],
        key=str,
    )
    table = sorted((tuple(r) for r in relational.upserted_table(existing, latest).collect()), key=str)
    assert table == expected

    db = str(tmp_path / "store.db")
    con = sqlite3.connect(db)
    con.execute("CREATE TABLE senor_temp (id VARCHAR(255), temp DOUBLE PRECISION)")
    con.executemany("INSERT INTO senor_temp VALUES (?, ?)", [tuple(r) for r in existing.collect()])
    con.commit()
    con.close()

    def connect(db=db):
        import sqlite3

        return sqlite3.connect(db, timeout=30)

    for _ in range(2):
        relational.merge_batch(latest, connect, "senor_temp", "senor_temp_stage")
        con = sqlite3.connect(db)
        rows = sorted(con.execute("SELECT id, temp FROM senor_temp").fetchall(), key=str)
        con.close()
        assert rows == expected


def test_text_outputs(spark, tmp_path):
    lines = spark.createDataFrame([("a.txt", 1, "hello world"), ("a.txt", 2, "")], "file_path string, line_no long, line string")
    out = str(tmp_path / "labelled")
    text.write_text(text.labelled_lines(lines, "out"), out)
    got = sorted(r["value"] for r in spark.read.text(out).collect())
    assert got == ["out> ", "out> hello world"]
    single = str(tmp_path / "single")
    text.write_one_file(lines, single)
    assert len([f for f in os.listdir(single) if f.endswith(".parquet")]) == 1
