import math

import pytest
from pyspark.sql import functions as F

from keyflow.operators import parsing

from tests.feeds import feed_of

CASES = [
    ("sensor_5,+1709251200,21,5", None, ("sensor_5", 1709251200, 21.0)),
    ("a,1,2.0,extra", None, ("a", 1, 2.0)),
    ("a,1, 2.5 ", None, ("a", 1, 2.5)),
    ("a,1,NaN", None, ("a", 1, math.nan)),
    ("a,1,-Infinity", None, ("a", 1, -math.inf)),
    ("a,1,1e3d", None, ("a", 1, 1000.0)),
    ("a,1,0x1p3", None, ("a", 1, 8.0)),
    ("a,1,.5F", None, ("a", 1, 0.5)),
    ("a,-7,3.", None, ("a", -7, 3.0)),
    (" A ,1,2", None, (" A ", 1, 2.0)),
    (",1,2", None, ("", 1, 2.0)),
    (None, "null", None),
    ("", "fields", None),
    ("   ", "fields", None),
    ("a,1", "fields", None),
    ("a,1,", "fields", None),
    ("a\t1\t2", "fields", None),
    ("a,1.5,2", "timestamp", None),
    ("a,12\n,2", "timestamp", None),
    ("a, 1,2", "timestamp", None),
    ("a,1.0,2", "timestamp", None),
    ("a,99999999999999999999,2", "timestamp", None),
    ("a,1,inf", "temperature", None),
    ("a,1,n/a", "temperature", None),
    ("a,1,nan", "temperature", None),
    ("a,1,NaNd", "temperature", None),
    ("a,1, ", "temperature", None),
    ("a,1,21;b", "temperature", None),
]


@pytest.mark.parametrize("payload, reason, reading", CASES)
def test_parse_rule(spark, payload, reason, reading):
    feed = feed_of(spark, [payload])
    parsed = parsing.parse_feed(feed).first()
    assert parsed["reason"] == reason
    if reading is None:
        assert parsed["id"] is None and parsed["ts"] is None and parsed["temperature"] is None
    else:
        got = (parsed["id"], parsed["ts"], parsed["temperature"])
        assert got[:2] == reading[:2]
        assert (math.isnan(got[2]) and math.isnan(reading[2])) or got[2] == reading[2]


def test_readings_and_rejects_partition_the_messages(spark):
    payloads = [c[0] for c in CASES]
    feed = feed_of(spark, payloads)
    copies = feed.where(F.col("kafka_offset") <= 3)
    doubled = feed.unionByName(copies)
    readings = parsing.feed_readings(doubled)
    rejects = parsing.feed_rejects(doubled)
    valid = sum(1 for c in CASES if c[1] is None)
    assert readings.count() == valid
    assert rejects.count() == len(CASES) - valid
    keys_r = {(r[0], r[1]) for r in readings.select("kafka_partition", "kafka_offset").collect()}
    keys_j = {(r[0], r[1]) for r in rejects.select("kafka_partition", "kafka_offset").collect()}
    assert not keys_r & keys_j
    assert len(keys_r | keys_j) == len(CASES)


def test_landing_lines_drop_one_carriage_return(spark):
    lines = spark.createDataFrame(
        [("f.csv", 1, "id,timestamp,temperature\r"), ("f.csv", 2, "s,1,2.5\r"), ("f.csv", 3, "﻿s,1,2"), ("f.csv", 4, "")],
        "file_path string, line_no long, line string",
    )
    good = {r["line_no"]: r for r in parsing.line_readings(lines).collect()}
    bad = {r["line_no"]: r["reason"] for r in parsing.line_rejects(lines).collect()}
    assert set(good) == {2, 3}
    assert good[2]["temperature"] == 2.5
    assert good[3]["id"] == "﻿s"
    assert bad == {1: "timestamp", 4: "fields"}


def test_strict_parse_fails_naming_the_line(spark):
    lines = spark.createDataFrame(
        [("a.csv", 1, "s,1,2"), ("b.csv", 7, "s,x,2")], "file_path string, line_no long, line string"
    )
    with pytest.raises(Exception, match="b.csv:7"):
        parsing.strict_line_readings(lines).count()
    ok = lines.where(F.col("file_path") == "a.csv")
    assert parsing.strict_line_readings(ok).count() == 1


def test_negative_zero_survives_removal_of_copies(spark):
    feed = feed_of(spark, ["a,1,-0.0"])
    (row,) = parsing.feed_readings(feed.unionAll(feed)).collect()
    assert str(row["temperature"]) == "-0.0"
