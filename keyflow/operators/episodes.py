"""Episodes: unbroken runs of a sensor's readings above a threshold, in event-time order.

The running number of readings at or below the threshold is the same for all
readings of a run, and one more at the reading that ends it. So a run and its
end meet in one grouped aggregate. The running number is a chunked scan
(``keyflow.operators.scan``), and the aggregate is partial before the shuffle:
neither a busy sensor nor a run of any length ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.order import ARRIVAL_COLS
from keyflow.operators.routing import is_high
from keyflow.operators.scan import running_aggregates


def high_episodes(readings: DataFrame, threshold: float = 30.0, chunk_seconds: int = 300) -> DataFrame:
    """One row per episode: its first reading, start, end, number of readings, peak, and when it was cleared.

    Readings with equal ``ts`` go in arrival order. ``cleared_ts`` is the time
    of the reading that ended the episode, null if none did. ``chunk_seconds``
    is the span of event time that one task orders for a sensor.
    """
    high = is_high(threshold)
    scanned = running_aggregates(
        readings.select("id", "ts", "temperature", *ARRIVAL_COLS),
        ["id"],
        [F.col("ts"), *map(F.col, ARRIVAL_COLS)],
        F.floor(F.col("ts") / F.lit(chunk_seconds)),
        {"n_normal": ("count", F.when(~high, 1))},
    )
    first = F.struct("ts", F.unix_micros("broker_ts").alias("arrival"), "kafka_partition", "kafka_offset")
    return (
        scanned.groupBy("id", F.when(high, F.col("n_normal")).otherwise(F.col("n_normal") - 1).alias("run"))
        .agg(
            F.min(F.when(high, first)).alias("first"),
            F.max(F.when(high, F.col("ts"))).alias("end_ts"),
            F.count(F.when(high, 1)).alias("readings"),
            F.max(F.when(high, F.col("temperature"))).alias("peak_temperature"),
            F.max(F.when(~high, F.col("ts"))).alias("cleared_ts"),
        )
        .where("readings > 0")
        .select(
            "first.kafka_partition",
            "first.kafka_offset",
            "id",
            F.col("first.ts").alias("start_ts"),
            "end_ts",
            "readings",
            "peak_temperature",
            "cleared_ts",
        )
    )
