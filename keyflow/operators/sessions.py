"""Event-time sessions per sensor: readings at most ``gap`` seconds apart share a session.

``session_window`` would put every reading of a sensor in one task, and one
sensor may hold a large share of all readings. Sessions are found in two
levels instead:

1. readings are cut into ``(id, bucket)`` groups by ``bucket_seconds`` of ``ts``;
   inside each group a lag over ``ts`` marks where a new local session starts,
   and a grouped aggregate summarises each local session;
2. only the first and the last local session of a group can touch a
   neighbouring bucket. Those boundary summaries (at most two per group, so
   bounded by the time span, not by the data volume) are merged in ``ts``
   order per sensor with the same gap rule; interior sessions are final.

A session reports ``[first ts, last ts + gap)``, the count and the minimum
and maximum temperature (NaN above every number).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.order import time_of_seconds

DEFAULT_BUCKET_SECONDS = 300


def _far_apart(earlier: Column, later: Column, gap_seconds: int) -> Column:
    """Whether a session ends between two times; so it does where there is no earlier one or the gap overflows."""
    return F.coalesce(F.try_subtract(later, earlier) > F.lit(gap_seconds), F.lit(True))


def session_stats(
    readings: DataFrame, gap_seconds: int = 60, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, n_parts: int | None = None
) -> DataFrame:
    """``id, session_start, session_end, count, min_temperature, max_temperature``.

    ``n_parts`` is the number of partitions that the buckets are dealt to, by default Spark's own choice.
    """
    local = session_parts(readings, gap_seconds, bucket_seconds, edges=True, n_parts=n_parts)
    merged = merge_sessions(local.where("edge").drop("edge"), gap_seconds)
    return with_times(local.where("NOT edge").drop("edge").unionByName(merged), gap_seconds)


def session_parts(
    readings: DataFrame, gap_seconds: int, bucket_seconds: int, edges: bool = False, n_parts: int | None = None
) -> DataFrame:
    """Sessions inside each bucket: ``id, first_ts, last_ts, count, min_temperature, max_temperature``.

    With ``edges``, also ``edge``: whether it is the first or last of its
    bucket, and so may go on in the next one.
    """
    r = readings.select("id", "ts", "temperature").withColumn(
        "_bucket", F.floor(F.col("ts") / F.lit(bucket_seconds)).cast("bigint")
    )
    if n_parts:
        r = r.repartition(n_parts, "id", "_bucket")
    in_bucket = Window.partitionBy("id", "_bucket").orderBy("ts")
    prev_ts = F.lag("ts").over(in_bucket)
    starts = r.withColumn("_new", _far_apart(prev_ts, F.col("ts"), gap_seconds).cast("int"))
    local_id = F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    local = (
        starts.withColumn("_local", local_id)
        .groupBy("id", "_bucket", "_local")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count(F.lit(1)).alias("count"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
        )
    )
    if edges:
        n_local = F.max("_local").over(Window.partitionBy("id", "_bucket"))
        local = local.withColumn("edge", (F.col("_local") == 1) | (F.col("_local") == n_local))
    return local.drop("_bucket", "_local")


def merge_sessions(parts: DataFrame, gap_seconds: int) -> DataFrame:
    """Parts of sessions that overlap or lie at most the gap apart, joined per sensor."""
    per_id = Window.partitionBy("id").orderBy("first_ts", "last_ts")
    reached = F.max("last_ts").over(per_id.rowsBetween(Window.unboundedPreceding, -1))
    merged_id = F.sum("_new").over(per_id.rowsBetween(Window.unboundedPreceding, 0))
    return (
        parts.withColumn("_new", _far_apart(reached, F.col("first_ts"), gap_seconds).cast("int"))
        .withColumn("_merged", merged_id)
        .groupBy("id", "_merged")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("count").alias("count"),
            F.min("min_temperature").alias("min_temperature"),
            F.max("max_temperature").alias("max_temperature"),
        )
        .drop("_merged")
    )


def single_sessions(readings: DataFrame) -> DataFrame:
    """Every reading as a session of its own."""
    temperature = F.col("temperature")
    return readings.select(
        "id",
        F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
        F.lit(1).cast("bigint").alias("count"),
        temperature.alias("min_temperature"),
        temperature.alias("max_temperature"),
    )


def with_times(sessions: DataFrame, gap_seconds: int, *also: str) -> DataFrame:
    """Sessions as results: from the first reading to the gap after the last one."""
    return sessions.select(
        "id",
        time_of_seconds(F.col("first_ts")).alias("session_start"),
        time_of_seconds(F.try_add("last_ts", F.lit(gap_seconds))).alias("session_end"),
        F.col("count").cast("bigint").alias("count"),
        "min_temperature",
        "max_temperature",
        *also,
    )
