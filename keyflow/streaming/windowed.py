"""Event-time windows and sessions on a stream, with an output for readings that come too late.

``window_minimum_step`` and ``session_step`` plug into
``keyflow.streaming.carried``: each micro-batch runs the batch operator, and
what stays open goes to the next one. Spark's own windowed aggregation drops
rows behind the watermark; here they are results. ``window_min_native`` is the
shorter form for jobs that can do without late readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.order import ARRIVAL_COLS, coldest_first_key, time_of_millis
from keyflow.operators import lateness, sessions
from keyflow.operators.scan import chunk_seconds_for
from keyflow.session import materialize
from keyflow.streaming.carried import Step


def _latest(*times: int | None) -> int | None:
    return max((t for t in times if t is not None), default=None)


#: Open windows with their coldest readings, and one row without an id for the newest event time.
OPEN_WINDOWS = (
    "id string, window_start_ms bigint, best struct<k_temp: double, k_us: bigint, k_part: int, k_off: bigint, "
    "ts: bigint, kafka_partition: int, kafka_offset: bigint>, newest_ms bigint"
)


def window_minimum_step(size_seconds: int = 15, delay_ms: int = 2000, lateness_ms: int = 60_000) -> Step:
    """Coldest reading per sensor and window so far, and the readings too late for theirs.

    Every micro-batch gives one ``update`` row per window that it adds to, and
    one ``late`` row per reading behind the watermark and the lateness. The
    watermark moves with every reading, as in ``keyflow.operators.lateness``.
    """
    size_ms = size_seconds * 1000

    def step(rows: DataFrame, carried: DataFrame) -> tuple[DataFrame, DataFrame]:
        earlier = carried.agg(F.max("newest_ms")).first()[0]
        known = carried.where("id IS NOT NULL").select("id", "window_start_ms", "best")
        chunk = chunk_seconds_for(rows, "broker_ts")
        classified = materialize(
            lateness.classify(rows, size_seconds, delay_ms, lateness_ms, chunk, earlier).select(*rows.columns, "e_ms", "window_start_ms", "class")
        )
        too_late = F.col("class") == lateness.TOO_LATE
        key = coldest_first_key("ts", "kafka_partition", "kafka_offset")
        added = classified.where(~too_late).groupBy("id", "window_start_ms").agg(F.min(key).alias("best"))
        before = known.withColumnRenamed("best", "before")
        updates = added.join(before, ["id", "window_start_ms"], "left").select(
            "id", "window_start_ms", F.least("best", "before").alias("best"), F.lit("update").alias("output")
        )
        late = classified.where(too_late).select("id", "window_start_ms", key.alias("best"), F.lit("late").alias("output"))
        results = updates.unionAll(late).select(
            "id",
            time_of_millis(F.col("window_start_ms")).alias("window_start"),
            time_of_millis(F.col("window_start_ms") + size_ms).alias("window_end"),
            "best.ts",
            F.col("best.k_temp").alias("temperature"),
            "best.kafka_partition",
            "best.kafka_offset",
            "output",
        )
        newest = _latest(earlier, classified.agg(F.max("e_ms")).first()[0])
        minima = added.unionAll(known).groupBy("id", "window_start_ms").agg(F.min("best").alias("best"))
        if newest is not None:
            minima = minima.where(F.col("window_start_ms") > max(newest - delay_ms - size_ms - lateness_ms + 1, -(2**63)))
        newest_row = rows.sparkSession.createDataFrame([(newest,)], "newest_ms bigint")
        return results, minima.unionByName(newest_row, allowMissingColumns=True)

    return step


#: Windows that can still fire or change, and one row without an id for the newest event time.
FIRING_WINDOWS = OPEN_WINDOWS + ", fired boolean"


def firing_step(size_seconds: int = 15, delay_ms: int = 2000, lateness_ms: int = 60_000) -> Step:
    """Every result of the late-tolerant window minimum, as ``keyflow.operators.lateness.firing_log`` has them.

    A window gives its minimum at the reading that lifts the watermark to its end, and
    again at every late reading, wherever the stream is cut into micro-batches.
    """
    size_ms = size_seconds * 1000
    window = ["id", "window_start_ms"]

    def step(rows: DataFrame, carried: DataFrame) -> tuple[DataFrame, DataFrame]:
        earlier = carried.agg(F.max("newest_ms")).first()[0]
        known = carried.where("id IS NOT NULL").select(*window, "best", "fired")
        chunk = chunk_seconds_for(rows, "broker_ts")
        kept = [*rows.columns, "e_ms", "window_start_ms", "class"]
        classified = materialize(lateness.classify(rows, size_seconds, delay_ms, lateness_ms, chunk, earlier).select(*kept))
        accepted = classified.where(F.col("class") != lateness.TOO_LATE)
        key = coldest_first_key("ts", "kafka_partition", "kafka_offset")

        on_time = accepted.where(F.col("class") == lateness.ON_TIME).select(*window, key.alias("best"))
        waiting = on_time.unionByName(known.where("NOT fired").drop("fired")).groupBy(*window).agg(F.min("best").alias("best"))
        waiting = waiting.withColumn("end_ms", F.col("window_start_ms") + size_ms)
        triggers = lateness.trigger_per_end(classified, waiting.select("end_ms"), size_ms, delay_ms)
        fired = materialize(waiting.join(triggers, "end_ms").where("trigger_offset IS NOT NULL"))

        updated = accepted.where(F.col("class") == lateness.LATE_UPDATE)
        so_far = Window.partitionBy(*window).orderBy(*ARRIVAL_COLS).rowsBetween(Window.unboundedPreceding, 0)
        late = (
            accepted.join(updated.select(*window).distinct(), window, "left_semi")
            .withColumn("so_far", F.min(key).over(so_far))
            .where(F.col("class") == lateness.LATE_UPDATE)
            .join(known.select(*window, F.col("best").alias("before")), window, "left")
            .select(
                *window,
                F.least("so_far", "before").alias("best"),
                F.col("kafka_partition").alias("trigger_partition"),
                F.col("kafka_offset").alias("trigger_offset"),
                F.lit("late").alias("kind"),
            )
        )
        results = fired.withColumn("kind", F.lit("watermark")).drop("end_ms").unionByName(late)

        newest = _latest(earlier, classified.agg(F.max("e_ms")).first()[0])
        states = [
            # A late reading shows that its window's time to fire has passed, even if nothing was in it.
            accepted.select(*window, key.alias("best"), (F.col("class") == lateness.LATE_UPDATE).alias("fired")),
            fired.select(*window, "best", F.lit(True).alias("fired")),
            known,
        ]
        left = states[0].unionByName(states[1]).unionByName(states[2]).groupBy(*window)
        left = left.agg(F.min("best").alias("best"), F.max("fired").alias("fired"))
        if newest is not None:
            oldest = max(newest - delay_ms - size_ms - lateness_ms + 1, -(2**63))
            left = left.where(F.coalesce(F.col("window_start_ms") > oldest, F.lit(True)))
        newest_row = rows.sparkSession.createDataFrame([(newest,)], "newest_ms bigint")
        return _firings(results), left.unionByName(newest_row, allowMissingColumns=True)

    return step


def firings_at_end(carried: DataFrame) -> DataFrame:
    """The windows that only the end of the input fires."""
    left = carried.where("id IS NOT NULL AND NOT fired")
    no_trigger = {"trigger_partition": F.lit(None).cast("int"), "trigger_offset": F.lit(None).cast("bigint")}
    return _firings(left.withColumns({**no_trigger, "kind": F.lit("end")}))


def _firings(results: DataFrame) -> DataFrame:
    return results.select(
        "id",
        time_of_millis(F.col("window_start_ms")).alias("window_start"),
        "kind",
        "trigger_partition",
        "trigger_offset",
        F.col("best.ts").alias("min_ts"),
        F.col("best.k_temp").alias("min_temperature"),
    )


#: Open sessions, and one row without an id for the newest event time.
OPEN_SESSIONS = (
    "id string, first_ts bigint, last_ts bigint, count bigint, min_temperature double, max_temperature double, newest_ts bigint"
)


def session_step(gap_seconds: int = 60, delay_seconds: int = 2) -> Step:
    """Sessions per sensor, each once the watermark has passed its end, and the readings that came after that.

    The watermark moves once per micro-batch. A reading is late when a session
    of its own would have ended by then. It comes back as that session, with
    ``output`` = ``late``, so the counts of all rows add up to the readings.
    """

    def closed_by(newest: int | None) -> int | None:
        """The latest last reading of a session that has ended."""
        return None if newest is None else max(newest - delay_seconds - gap_seconds, -(2**63))

    def step(rows: DataFrame, carried: DataFrame) -> tuple[DataFrame, DataFrame]:
        earlier = carried.agg(F.max("newest_ts")).first()[0]
        newest = max((t for t in (earlier, rows.agg(F.max("ts")).first()[0]) if t is not None), default=None)
        is_late = F.coalesce(F.col("ts") <= F.lit(closed_by(earlier)), F.lit(False))
        width = max(gap_seconds, chunk_seconds_for(rows, "broker_ts"))
        known = carried.where("id IS NOT NULL").drop("newest_ts")
        found = sessions.session_parts(rows.where(~is_late), gap_seconds, width)
        merged = materialize(sessions.merge_sessions(found.unionByName(known), gap_seconds))
        is_closed = F.coalesce(F.col("last_ts") <= F.lit(closed_by(newest)), F.lit(False))
        late = sessions.single_sessions(rows.where(is_late))
        results = merged.where(is_closed).withColumn("output", F.lit("session")).unionByName(late.withColumn("output", F.lit("late")))
        newest_row = rows.sparkSession.createDataFrame([(newest,)], "newest_ts bigint")
        return (
            sessions.with_times(results, gap_seconds, "output"),
            merged.where(~is_closed).unionByName(newest_row, allowMissingColumns=True),
        )

    return step


def window_min_native(
    readings: DataFrame, size_seconds: int = 15, delay_ms: int = 2000, lateness_ms: int = 60_000
) -> DataFrame:
    """The window minimum as Spark's own windowed streaming aggregation, for update-mode sinks.

    The watermark trails the largest event time by the delay plus the allowed
    lateness, so a window keeps updating until its lateness has passed, and
    state for older windows is dropped. Readings behind the watermark are
    dropped rather than routed to a side output; use
    ``window_minimum_step`` when late readings must be kept.
    """
    coldest = F.min(coldest_first_key("ts", "kafka_partition", "kafka_offset")).alias("m")
    return (
        readings.withWatermark("event_time", f"{delay_ms + lateness_ms} milliseconds")
        .groupBy("id", F.window("event_time", f"{size_seconds} seconds").alias("w"))
        .agg(coldest)
        .select(
            "id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            F.col("m.ts").alias("ts"),
            F.col("m.k_temp").alias("temperature"),
            F.col("m.kafka_partition").alias("kafka_partition"),
            F.col("m.kafka_offset").alias("kafka_offset"),
        )
    )
