"""Window jobs: event- and processing-time windows, sessions, watermarks and late data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import hooks, lateness, sessions, time_windows
from keyflow.operators.scan import parts_for
from keyflow.plans import inputs
from keyflow.session import materialize
from keyflow.sinks.text import write_table


def event_window_count(spark: SparkSession, data_dir: str, size_seconds: int = 15) -> DataFrame:
    """Readings per sensor and tumbling event-time window."""
    return time_windows.window_counts(inputs.readings(spark, data_dir), size_seconds)


def event_window_count_end_millis(spark: SparkSession, data_dir: str, size_seconds: int = 15) -> DataFrame:
    """Readings per sensor and 15 s event-time window, by window end in epoch milliseconds."""
    return time_windows.window_counts_end_millis(inputs.readings(spark, data_dir), size_seconds)


def event_window_mean(spark: SparkSession, data_dir: str, size_seconds: int = 15) -> DataFrame:
    """Mean temperature per sensor and tumbling event-time window (sum and count)."""
    return time_windows.window_means(inputs.readings(spark, data_dir), size_seconds)


def share_of_high() -> time_windows.Aggregate:
    """The share of readings above 30 degrees, as an example of a user's own aggregate."""

    def counts(high: Column, n: Column) -> Column:
        return F.struct(high.cast("long").alias("high"), n.cast("long").alias("n"))

    def is_high(reading: Column) -> Column:
        return (reading["temperature"] > 30) & ~F.isnan(reading["temperature"])

    return time_windows.Aggregate(
        empty=counts(F.lit(0), F.lit(0)),
        add=lambda a, reading: counts(a["high"] + is_high(reading).cast("int"), a["n"] + 1),
        merge=lambda a, b: counts(a["high"] + b["high"], a["n"] + b["n"]),
        result=lambda a: a["high"] / a["n"],
    )


def window_user_aggregate(
    spark: SparkSession, data_dir: str, aggregate: time_windows.Aggregate | None = None, name: str = "high_share"
) -> DataFrame:
    """The caller's own aggregate per sensor and 15 s window; by default the share of readings above 30 degrees."""
    return time_windows.window_aggregates(inputs.readings(spark, data_dir), aggregate or share_of_high(), name).where(
        "window_start IS NOT NULL"
    )


def sliding_window_stats(spark: SparkSession, data_dir: str, size_seconds: int = 60, slide_seconds: int = 15) -> DataFrame:
    """Count and mean per sensor in overlapping event-time windows."""
    return time_windows.sliding_window_stats(inputs.readings(spark, data_dir), size_seconds, slide_seconds)


def session_window_stats(spark: SparkSession, data_dir: str, gap_seconds: int = 60) -> DataFrame:
    """Sessions of readings at most ``gap`` apart per sensor, with count and range."""
    bucket = max(gap_seconds, inputs.arrival_chunk_seconds(spark, data_dir, per_key=True))
    return sessions.session_stats(inputs.readings(spark, data_dir), gap_seconds, bucket, parts_for(inputs.feed(spark, data_dir)))


def window_sum_first_fields(spark: SparkSession, data_dir: str, size_seconds: int = 15) -> DataFrame:
    """Temperature sum per window with the timestamp of the window's first arrival."""
    return time_windows.window_sum_first_fields(inputs.readings(spark, data_dir), size_seconds)


def coldest_reading_per_window(spark: SparkSession, data_dir: str, size_seconds: int = 86400) -> DataFrame:
    """Coldest reading per sensor and tumbling window over the whole history."""
    return time_windows.coldest_per_window(inputs.readings_with_copies(spark, data_dir), size_seconds)


def sensor_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max and mean temperature per sensor and UTC day of event time."""
    return time_windows.daily_stats(inputs.readings(spark, data_dir))


def daily_stats_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each sensor's daily figures, by the date it was published on."""
    return time_windows.published_daily_stats(inputs.readings(spark, data_dir))


def processing_time_window_count(spark: SparkSession, data_dir: str, size_seconds: int = 15) -> DataFrame:
    """Readings per sensor in 15 s windows of arrival time, by window end in epoch milliseconds."""
    return time_windows.processing_time_window_counts(inputs.readings(spark, data_dir), size_seconds)


def processing_time_late_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late output of 15 s processing-time windows with 60 s lateness: always empty."""
    return time_windows.processing_time_late_output(inputs.readings(spark, data_dir))


def classified_readings(spark: SparkSession, data_dir: str, delay_ms: int = lateness.DEFAULT_DELAY_MS) -> DataFrame:
    """Readings with their watermark and lateness class; the global scan's chunks are sized from the data."""
    readings, chunk = inputs.ordered_readings(spark, data_dir, per_key=False)
    return lateness.classify(readings, delay_ms=delay_ms, chunk_seconds=chunk)


def lateness_class_per_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading labelled on_time, late_update or too_late (15 s windows, 2 s delay, 60 s lateness)."""
    return lateness.lateness_classes(classified_readings(spark, data_dir))


def late_readings_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings too late for their 15 s window, unchanged."""
    return lateness.late_side_output(classified_readings(spark, data_dir))


def late_data_audit_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, readings on time, late but accepted, and too late."""
    return lateness.late_audit(classified_readings(spark, data_dir))


def window_min_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coldest accepted reading per sensor and 15 s window (2 s delay, 60 s lateness)."""
    return lateness.window_minimum(classified_readings(spark, data_dir))


def ascending_watermark_window_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the window minimum, with a watermark only 1 ms behind the highest event time."""
    return lateness.window_minimum(classified_readings(spark, data_dir, delay_ms=1))


def window_firing_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every result the late-tolerant window minimum emits, late updates included.

    The classified readings feed three branches (on-time minima, watermark
    triggers, late updates), so they are computed once and checkpointed.
    """
    return lateness.firing_log(materialize(classified_readings(spark, data_dir)))


def window_reduce_stub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise fold per sensor and 15 s window: highest temperature with the newest timestamp."""
    return hooks.window_reduce(inputs.readings(spark, data_dir))


def window_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user function over each sensor's 15 s window: here ``(id, window end ms, row count)``."""
    return hooks.window_apply(inputs.readings(spark, data_dir))


def run_window_min_with_late_output(spark: SparkSession, data_dir: str, minima_out: str, late_out: str) -> None:
    """Write window minima and the too-late readings to separate tables from one classification."""
    classified = classified_readings(spark, data_dir)
    write_table(lateness.window_minimum(classified), minima_out)
    write_table(lateness.late_side_output(classified), late_out)
