"""The input tables of the jobs, read from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators.parsing import feed_readings
from keyflow.operators.scan import chunk_seconds_for
from keyflow.session import stored
from keyflow.sources.tables import read_table

FEED = "sensor_feed"
LANDING = "landing_lines"
PROSE = "prose_lines"
SENSOR_TEMP = "sensor_temp"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the readings topic as a consumer received them (copies included)."""
    return read_table(spark, data_dir, FEED)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings of the topic, one per message."""
    return feed_readings(feed(spark, data_dir))


def readings_with_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings of the topic, redelivered copies included: enough for minima, maxima and last arrivals."""
    return feed_readings(feed(spark, data_dir), dedup=False)


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING)


def prose(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PROSE)


def sensor_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SENSOR_TEMP)


# One sensor may hold up to this share of all readings; per-sensor scans size
# their chunks so that even such a sensor's chunks stay near the target size.
HOT_KEY_SHARE = 1 / 3


def ordered_readings(spark: SparkSession, data_dir: str, per_key: bool = True) -> tuple[DataFrame, int]:
    """Readings for a scan in arrival order, and the width of its chunks in seconds of arrival time.

    A scan reads its input several times, so the parsed readings are stored first.
    """
    rows = stored(readings(spark, data_dir), "readings")
    return rows, chunk_seconds_for(rows, "broker_ts", key_share=HOT_KEY_SHARE if per_key else 1.0)


def arrival_chunk_seconds(spark: SparkSession, data_dir: str, per_key: bool) -> int:
    """Arrival-time chunk width for scans over the topic, from its row count and time span."""
    return chunk_seconds_for(feed(spark, data_dir), "broker_ts", key_share=HOT_KEY_SHARE if per_key else 1.0)
