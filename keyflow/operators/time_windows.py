"""Tumbling, sliding and daily windows of event time or arrival time per sensor.

Every window here is epoch-aligned, ``[start, start + size)``, and every
aggregate is one ``groupBy(id, window)`` with built-in aggregates, so Spark
plans a partial aggregate before the shuffle and a final one after it: a hot
sensor costs one partial row per map task and window, not one row per reading.
``F.window`` is used because it works unchanged on batch and streaming frames.

Arg-min and arg-max selections are the minimum or maximum of a struct whose
first field is the temperature and whose next fields are the arrival order,
so ties go to the earliest arrival and NaN sorts above every number.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.order import arrival_key, coldest_first_key, epoch_day


def interval(seconds: int) -> str:
    return f"{int(seconds)} seconds"


def _window(time_col: str, size_seconds: int, slide_seconds: int | None = None) -> Column:
    if slide_seconds is None or slide_seconds == size_seconds:
        return F.window(time_col, interval(size_seconds))
    return F.window(time_col, interval(size_seconds), interval(slide_seconds))


def window_counts(readings: DataFrame, size_seconds: int = 15, time_col: str = "event_time") -> DataFrame:
    """``id, window_start, window_end, count`` per tumbling window holding readings."""
    return (
        readings.groupBy("id", _window(time_col, size_seconds).alias("w"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
    )


def window_counts_end_millis(readings: DataFrame, size_seconds: int = 15, time_col: str = "event_time") -> DataFrame:
    """``id, window_end_ms, count``: the window reported by its end in epoch milliseconds."""
    return window_counts(readings, size_seconds, time_col).select(
        "id", F.unix_millis("window_end").alias("window_end_ms"), "count"
    )


def window_means(readings: DataFrame, size_seconds: int = 15) -> DataFrame:
    """Mean temperature per tumbling window as a mergeable (sum, count) aggregate."""
    return (
        readings.groupBy("id", _window("event_time", size_seconds).alias("w"))
        .agg(F.count(F.lit(1)).alias("count"), F.sum("temperature").alias("sum_temperature"))
        .select(
            "id",
            F.col("w.start").alias("window_start"),
            "count",
            (F.col("sum_temperature") / F.col("count")).alias("mean_temperature"),
        )
    )


def sliding_window_stats(readings: DataFrame, size_seconds: int = 60, slide_seconds: int = 15) -> DataFrame:
    """Count and mean per overlapping window.

    Readings are summed up once in panes, the longest stretches that every
    window holds whole or not at all. Only panes are copied to their windows.
    """
    pane = _window("event_time", math.gcd(size_seconds, slide_seconds))
    panes = readings.groupBy("id", pane.alias("pane")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("total")
    )
    return (
        panes.select("id", F.col("pane.start").alias("pane_start"), "n", "total")
        .groupBy("id", _window("pane_start", size_seconds, slide_seconds).alias("w"))
        .agg(F.sum("n").alias("count"), F.sum("total").alias("total"))
        .select(
            "id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "count",
            (F.col("total") / F.col("count")).alias("mean_temperature"),
        )
    )


def window_sum_first_fields(readings: DataFrame, size_seconds: int = 15) -> DataFrame:
    """Sum per window, with the timestamp of the window's first-arriving reading."""
    first = F.min(F.struct(arrival_key().alias("a"), F.col("ts").alias("ts")))
    return (
        readings.groupBy("id", _window("event_time", size_seconds).alias("w"))
        .agg(first.alias("first"), F.sum("temperature").alias("sum_temperature"))
        .select("id", F.col("w.start").alias("window_start"), F.col("first.ts").alias("first_ts"), "sum_temperature")
    )


def coldest_per_window(readings: DataFrame, size_seconds: int = 86400) -> DataFrame:
    """The coldest reading per sensor and window, earliest arrival on ties, however late."""
    coldest = F.min(coldest_first_key("ts", "kafka_partition", "kafka_offset"))
    return (
        readings.groupBy("id", _window("event_time", size_seconds).alias("w"))
        .agg(coldest.alias("c"))
        .select(
            "id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            F.col("c.ts").alias("ts"),
            F.col("c.k_temp").alias("temperature"),
            F.col("c.kafka_partition").alias("kafka_partition"),
            F.col("c.kafka_offset").alias("kafka_offset"),
        )
    )


def daily_stats(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day of event time: count, min, max (NaN wins) and mean."""
    return readings.groupBy("id", epoch_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("count"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("mean_temperature"),
    )


def published_daily_stats(readings: DataFrame) -> DataFrame:
    """``daily_stats`` as they stood at the end of every date that changed them.

    A reading changes the figures of its day on the date of its arrival, or on
    that day if it arrives before. Readings are summed up per date first;
    what is then added up in order is one row per date.
    """
    day = epoch_day(F.col("ts"))
    changes = (
        readings.where("event_time IS NOT NULL")
        .groupBy("id", day.alias("day"), F.greatest(day, epoch_day(F.unix_seconds("broker_ts"))).alias("published"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("temperature").alias("low"),
            F.max("temperature").alias("high"),
            F.sum("temperature").alias("total"),
        )
    )
    so_far = Window.partitionBy("id", "day").orderBy("published").rowsBetween(Window.unboundedPreceding, 0)
    count = F.sum("n").over(so_far)
    return changes.select(
        "id",
        "day",
        "published",
        count.alias("count"),
        F.min("low").over(so_far).alias("min_temperature"),
        F.max("high").over(so_far).alias("max_temperature"),
        (F.sum("total").over(so_far) / count).alias("mean_temperature"),
    )


def processing_time_window_counts(readings: DataFrame, size_seconds: int = 15, clock_col: str = "broker_ts") -> DataFrame:
    """Counts per sensor in windows of the processing clock (arrival time), by window end in ms."""
    return window_counts_end_millis(readings, size_seconds, time_col=clock_col)


def live_clock_window_counts(readings: DataFrame, size_seconds: int = 15) -> DataFrame:
    """Counts per sensor in windows of the running job's own wall clock.

    The clock is ``current_timestamp()``, fixed once per query (per micro-batch
    on a stream), so a batch run puts every reading in the window of its start.
    """
    clocked = readings.withColumn("_clock", F.current_timestamp())
    return window_counts_end_millis(clocked, size_seconds, time_col="_clock")


def processing_time_late_output(
    readings: DataFrame,
    size_seconds: int = 15,
    lateness_seconds: int = 60,
    clock_col: str = "broker_ts",
) -> DataFrame:
    """Late side output of processing-time windows: readings whose window had expired.

    A reading is late when the clock at its arrival is past its window's end
    plus the allowed lateness. Under processing time the window is taken from
    that same clock, so the condition never holds and the output is empty;
    the check is still evaluated on every reading.
    """
    clock_us = F.unix_micros(F.col(clock_col))
    size_us = size_seconds * 1_000_000
    window_end_us = (F.floor(clock_us / F.lit(size_us)) + 1) * F.lit(size_us)
    late = clock_us >= window_end_us + F.lit(lateness_seconds * 1_000_000)
    return readings.where(late).select("id", "ts", "temperature")


class Aggregate(NamedTuple):
    """A user's own aggregate in column functions that can be merged in any order.

    ``add`` takes an accumulator and a reading, ``merge`` two accumulators; both
    return an accumulator of the type of ``empty``.
    """

    empty: Column
    add: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    result: Callable[[Column], Column]


def window_aggregates(readings: DataFrame, aggregate: Aggregate, name: str, size_seconds: int = 15) -> DataFrame:
    """``id, window_start, <name>``: the aggregate of every sensor's readings in each tumbling window.

    Readings are added up per second of arrival and offset bucket first, so a
    busy window never meets in one task whole; only its accumulators do.
    """
    part = F.struct(F.unix_seconds("broker_ts"), F.pmod("kafka_offset", F.lit(64)))
    reading = F.struct("ts", "temperature", "broker_ts", "kafka_partition", "kafka_offset")
    parts = (
        readings.groupBy("id", _window("event_time", size_seconds).alias("w"), part.alias("part"))
        .agg(F.collect_list(reading).alias("readings"))
        .select("id", "w", F.aggregate("readings", aggregate.empty, aggregate.add).alias("sum"))
    )
    merged = parts.groupBy("id", "w").agg(F.collect_list("sum").alias("sums"))
    total = F.aggregate("sums", aggregate.empty, aggregate.merge, aggregate.result)
    return merged.select("id", F.col("w.start").alias("window_start"), total.alias(name))
