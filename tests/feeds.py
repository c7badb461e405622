"""Building small topic tables for tests: readings in a chosen arrival order."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

FEED_SCHEMA = "kafka_partition int, kafka_offset bigint, broker_ts timestamp, msg_key string, payload string"
BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def feed_of(spark: SparkSession, payloads: list[str | None], partition: int = 0, seconds_apart: float = 1.0) -> DataFrame:
    """One message per payload, arriving in list order on one partition."""
    rows = [
        (partition, i + 1, BASE + dt.timedelta(seconds=seconds_apart * i), None, p) for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def java_text(v: float) -> str:
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    return repr(v)


def readings_feed(spark: SparkSession, readings: list[tuple[str, int, float]], seconds_apart: float = 1.0) -> DataFrame:
    return feed_of(spark, [f"{i},{t},{java_text(v)}" for i, t, v in readings], seconds_apart=seconds_apart)


# The readings of a given 24-line sample sensor file, in file (arrival) order.
SENSOR_FILE = [
    ("snesor_1", 1547717201, 5.2),
    ("snesor_6", 1547717201, 15.4),
    ("snesor_7", 1547717201, 6.7),
    ("snesor_10", 1547717201, 38.4),
    ("snesor_1", 1547717205, 21.2),
    ("snesor_1", 1547717212, 37.1),
    ("snesor_1", 1547717210, 5.2),
    ("snesor_1", 1547717213, 5.2),
    ("snesor_1", 1547717215, 1.2),
    ("snesor_1", 1547717315, 1.2),
    ("snesor_1", 1547717316, 1.2),
    ("snesor_1", 1547717320, 1.2),
    ("snesor_1", 1547718199, 35.2),
    ("snesor_1", 1547718206, 35.2),
    ("snesor_1", 1547718210, 34.2),
    ("snesor_1", 1547718211, 34.2),
    ("snesor_1", 1547718209, 34.2),
    ("snesor_1", 1547718212, 34.2),
    ("snesor_1", 1547718213, 34.2),
    ("snesor_1", 1547718206, 34.2),
    ("snesor_1", 1547718205, 34.2),
    ("snesor_1", 1547718202, 31.2),
    ("snesor_1", 1547718270, 35.2),
    ("snesor_1", 1547718272, 34.21),
]
