"""Orderings used by the keyed jobs.

Readings carry no sequence number; their arrival order is the topic's
``(broker_ts, kafka_partition, kafka_offset)``, a total order once redelivered
copies are removed. Spark orders NaN above every number, including +Infinity,
which is the order the jobs require, so temperatures can be compared directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ARRIVAL_COLS = ("broker_ts", "kafka_partition", "kafka_offset")


def arrival_key() -> Column:
    """Ascending arrival order as one comparable struct."""
    return F.struct(
        F.unix_micros("broker_ts").alias("a_us"),
        F.col("kafka_partition").alias("a_part"),
        F.col("kafka_offset").alias("a_off"),
    )


def hottest_first_key(*payload: str) -> Column:
    """A struct whose maximum is the hottest reading, earliest arrival on ties."""
    return F.struct(
        F.col("temperature").alias("k_temp"),
        (-F.unix_micros("broker_ts")).alias("k_us"),
        (-F.col("kafka_partition")).alias("k_part"),
        (-F.col("kafka_offset")).alias("k_off"),
        *[F.col(c) for c in payload],
    )


def coldest_first_key(*payload: str) -> Column:
    """A struct whose minimum is the coldest reading, earliest arrival on ties."""
    return F.struct(
        F.col("temperature").alias("k_temp"),
        F.unix_micros("broker_ts").alias("k_us"),
        F.col("kafka_partition").alias("k_part"),
        F.col("kafka_offset").alias("k_off"),
        *[F.col(c) for c in payload],
    )


#: The largest number of seconds from 1970 that a timestamp can hold, either way.
MAX_SECONDS = (2**63 - 1) // 1_000_000


def epoch_day(seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value, whatever the session zone; null beyond the range of timestamps."""
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    return F.when(seconds.between(-MAX_SECONDS, MAX_SECONDS), day)


def time_of_seconds(seconds: Column) -> Column:
    """Timestamp of an epoch-seconds value; null beyond the range of timestamps."""
    return F.when(seconds.between(-MAX_SECONDS, MAX_SECONDS), F.timestamp_seconds(seconds))


def time_of_millis(millis: Column) -> Column:
    """Timestamp of an epoch-milliseconds value; null beyond the range of timestamps."""
    return F.when(millis.between(-1000 * MAX_SECONDS, 1000 * MAX_SECONDS), F.timestamp_millis(millis))
