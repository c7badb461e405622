"""Event-time windows with a watermark, allowed lateness and a late-data output.

A stream processor judges each reading against the watermark it has seen so
far: the largest event time of all earlier readings (of every sensor) minus a
fixed delay. For a reading in the epoch-aligned window ``[start, end)`` (in
milliseconds) with watermark ``wm`` and allowed lateness ``L``:

* ``on_time``: no watermark yet, or ``wm < end - 1``. It is aggregated and the
  window fires once, when the watermark first reaches ``end - 1``;
* ``late_update``: ``end - 1 <= wm < end - 1 + L``. It is aggregated and the
  window fires again at once;
* ``too_late``: otherwise. The window is gone; the reading goes unchanged to
  the late-data output.

The batch form replays this as if the watermark advanced after every reading.
The watermark is a running maximum over the whole table in arrival order. It
is computed with the chunked scan (``keyflow.operators.scan``) on 10-second
chunks of arrival time (every sensor's readings share a chunk, so chunks are
short), so no task orders more than one chunk of readings, and the results
match a reading-by-reading replay exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.order import ARRIVAL_COLS, arrival_key, coldest_first_key, time_of_millis
from keyflow.operators.scan import running_aggregates, time_chunk

ON_TIME = "on_time"
LATE_UPDATE = "late_update"
TOO_LATE = "too_late"

DEFAULT_SIZE_SECONDS = 15
DEFAULT_DELAY_MS = 2000
DEFAULT_LATENESS_MS = 60_000
DEFAULT_CHUNK_SECONDS = 10


def event_ms(ts: Column) -> Column:
    """Event time in epoch milliseconds from epoch seconds."""
    return F.try_multiply(ts, F.lit(1000))


def window_start_ms(e: Column, size_ms: int) -> Column:
    return F.try_subtract(e, F.pmod(e, F.lit(size_ms)))  # a division would round times far from 1970


def _arrival_order() -> list[Column]:
    return [F.col(c) for c in ARRIVAL_COLS]


def with_watermark_before(
    readings: DataFrame,
    delay_ms: int = DEFAULT_DELAY_MS,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    newest_ms: int | None = None,
) -> DataFrame:
    """Add ``e_ms`` and ``watermark_ms``: the largest ``e_ms`` of all earlier readings minus the delay.

    ``newest_ms`` is the largest event time before these readings, if there
    were any. Without it ``watermark_ms`` is null for the first reading. Arrival
    order ``(broker_ts, kafka_partition, kafka_offset)`` must be total.
    """
    with_e = readings.withColumn("e_ms", event_ms(F.col("ts")))
    scanned = running_aggregates(
        with_e,
        [],
        _arrival_order(),
        time_chunk("broker_ts", chunk_seconds),
        {"_prev_max_e": ("max", F.col("e_ms"))},
        inclusive=False,
    )
    newest = F.greatest("_prev_max_e", F.lit(newest_ms).cast("bigint"))
    return scanned.withColumn("watermark_ms", newest - F.lit(delay_ms)).drop("_prev_max_e")


def classify(
    readings: DataFrame,
    size_seconds: int = DEFAULT_SIZE_SECONDS,
    delay_ms: int = DEFAULT_DELAY_MS,
    lateness_ms: int = DEFAULT_LATENESS_MS,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    newest_ms: int | None = None,
) -> DataFrame:
    """Every reading with ``e_ms, window_start_ms, window_end_ms, watermark_ms, class``.

    ``newest_ms``: the largest event time of readings that came before these.
    """
    size_ms = size_seconds * 1000
    w = with_watermark_before(readings, delay_ms, chunk_seconds, newest_ms)
    w = w.withColumn("window_start_ms", window_start_ms(F.col("e_ms"), size_ms)).withColumn(
        "window_end_ms", F.col("window_start_ms") + F.lit(size_ms)
    )
    wm, fire_at = F.col("watermark_ms"), F.col("window_end_ms") - F.lit(1)
    cls = (
        F.when(wm.isNull() | (wm < fire_at), F.lit(ON_TIME))
        .when(wm < fire_at + F.lit(lateness_ms), F.lit(LATE_UPDATE))
        .otherwise(F.lit(TOO_LATE))
    )
    return w.withColumn("class", cls)


def lateness_classes(classified: DataFrame) -> DataFrame:
    """``kafka_partition, kafka_offset, id, window_start, watermark_ms, class`` per reading."""
    return classified.select(
        "kafka_partition",
        "kafka_offset",
        "id",
        time_of_millis(F.col("window_start_ms")).alias("window_start"),
        "watermark_ms",
        "class",
    )


def late_side_output(classified: DataFrame) -> DataFrame:
    """The too-late readings, unchanged."""
    return classified.where(F.col("class") == TOO_LATE).select("kafka_partition", "kafka_offset", "id", "ts", "temperature")


def late_audit(classified: DataFrame) -> DataFrame:
    """Per sensor, how many readings fell in each class (zero when none)."""
    return classified.groupBy("id").agg(
        *[F.count(F.when(F.col("class") == c, 1)).alias(c) for c in (ON_TIME, LATE_UPDATE, TOO_LATE)]
    )


def _coldest(prefix: str = "m") -> list[Column]:
    return [
        F.col(f"{prefix}.ts").alias("ts"),
        F.col(f"{prefix}.k_temp").alias("temperature"),
        F.col(f"{prefix}.kafka_partition").alias("kafka_partition"),
        F.col(f"{prefix}.kafka_offset").alias("kafka_offset"),
    ]


def window_minimum(classified: DataFrame, size_seconds: int = DEFAULT_SIZE_SECONDS) -> DataFrame:
    """Coldest accepted (not too-late) reading per sensor and window, earliest arrival on ties."""
    accepted = classified.where(F.col("class") != TOO_LATE)
    return (
        accepted.groupBy("id", "window_start_ms")
        .agg(F.min(coldest_first_key("ts", "kafka_partition", "kafka_offset")).alias("m"))
        .select(
            "id",
            time_of_millis(F.col("window_start_ms")).alias("window_start"),
            time_of_millis(F.col("window_start_ms") + F.lit(size_seconds * 1000)).alias("window_end"),
            *_coldest(),
        )
    )


def trigger_per_end(
    classified: DataFrame, ends: DataFrame, size_ms: int, delay_ms: int, chunk_fanout_windows: int = 1024
) -> DataFrame:
    """For each window end in ``ends``, the first reading whose arrival lifts the watermark to ``end - 1``.

    The watermark after a reading is the running maximum of event time minus
    the delay, so the first reading that lifts it to ``end - 1`` is simply the
    first-arriving reading with ``e_ms >= end - 1 + delay``. A reading can
    therefore trigger every end up to ``floor((e + 1 - delay) / size) * size``;
    the trigger of an end is the earliest arrival among the readings whose
    largest end is at or above it - a suffix minimum over ends, computed with
    the chunked scan over the (small) table of distinct ends.
    """
    reach = classified.select(
        (F.floor((F.col("e_ms") + F.lit(1 - delay_ms)) / F.lit(size_ms)).cast("bigint") * F.lit(size_ms)).alias("end_ms"),
        arrival_key().alias("arrival"),
        F.col("kafka_partition"),
        F.col("kafka_offset"),
    ).where(F.col("end_ms").isNotNull())
    first_at = reach.groupBy("end_ms").agg(
        F.min(F.struct("arrival", "kafka_partition", "kafka_offset")).alias("first")
    )
    table = ends.select("end_ms").distinct().join(first_at, "end_ms", "full_outer")
    chunk = F.floor(-F.col("end_ms") / F.lit(size_ms * chunk_fanout_windows)).cast("bigint")
    scanned = running_aggregates(
        table,
        [],
        [F.col("end_ms").desc()],
        chunk,
        {"trigger": ("min", F.col("first"))},
        inclusive=True,
    )
    return scanned.join(ends.select("end_ms").distinct(), "end_ms", "left_semi").select(
        "end_ms",
        F.col("trigger.kafka_partition").alias("trigger_partition"),
        F.col("trigger.kafka_offset").alias("trigger_offset"),
    )


def firing_log(
    classified: DataFrame,
    size_seconds: int = DEFAULT_SIZE_SECONDS,
    delay_ms: int = DEFAULT_DELAY_MS,
) -> DataFrame:
    """Every result the late-tolerant window minimum emits.

    * ``watermark``: once per window with on-time readings, at the first
      reading that lifts the watermark to ``end - 1``; the minimum is over its
      on-time readings (no later reading of the window can be on time).
    * ``end``: the same for windows the watermark never reached; the end of
      input fires them.
    * ``late``: at every late-update reading, with the running minimum of the
      window's accepted readings up to and including it.
    """
    size_ms = size_seconds * 1000
    key = coldest_first_key("ts", "kafka_partition", "kafka_offset")

    on_time = (
        classified.where(F.col("class") == ON_TIME)
        .groupBy("id", "window_start_ms", "window_end_ms")
        .agg(F.min(key).alias("m"))
    )
    triggers = trigger_per_end(classified, on_time.select(F.col("window_end_ms").alias("end_ms")), size_ms, delay_ms)
    fired = on_time.join(triggers, on_time["window_end_ms"] == triggers["end_ms"], "left").select(
        "id",
        "window_start_ms",
        F.when(F.col("trigger_offset").isNotNull(), F.lit("watermark")).otherwise(F.lit("end")).alias("kind"),
        "trigger_partition",
        "trigger_offset",
        F.col("m.ts").alias("min_ts"),
        F.col("m.k_temp").alias("min_temperature"),
    )

    # Few windows have late updates, and each holds one sensor's readings of some seconds.
    updated = classified.where(F.col("class") == LATE_UPDATE).select("id", "window_start_ms").distinct()
    so_far = Window.partitionBy("id", "window_start_ms").orderBy(*_arrival_order()).rowsBetween(Window.unboundedPreceding, 0)
    running = (
        classified.where(F.col("class") != TOO_LATE)
        .join(updated, ["id", "window_start_ms"], "left_semi")
        .withColumn("m", F.min(key).over(so_far))
    )
    late = running.where(F.col("class") == LATE_UPDATE).select(
        "id",
        "window_start_ms",
        F.lit("late").alias("kind"),
        F.col("kafka_partition").alias("trigger_partition"),
        F.col("kafka_offset").alias("trigger_offset"),
        F.col("m.ts").alias("min_ts"),
        F.col("m.k_temp").alias("min_temperature"),
    )
    return fired.unionByName(late).select(
        "id",
        time_of_millis(F.col("window_start_ms")).alias("window_start"),
        "kind",
        "trigger_partition",
        "trigger_offset",
        "min_ts",
        "min_temperature",
    )

