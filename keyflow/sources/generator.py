"""Seeded random-walk readings for stand-in sensors, at any size.

Every sensor ``k`` starts at ``60 + 20 * z0`` and adds a standard normal step
``z`` at every tick before emitting. The normals come from Box-Muller over
``xxhash64(seed, k, tick, stream)``, so each value depends only on its
coordinates and never on partitioning or cluster size (``randn`` does depend
on partitioning).

The walk is a running sum per sensor. The steps are stored as fixed-point
integers (nanounits), which makes the sum exact and associative: the total of
earlier tick blocks is a plain grouped sum and the walk within a block a
running window. A block has at least as many ticks as a sensor has blocks, so
no task orders more than about the square root of a long history.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

STEP_SCALE = 1_000_000_000  # steps are summed as integer nanounits
TWO_POW_53 = float(2**53)


def _uniform(seed: int, *coords: Column) -> Column:
    h = F.xxhash64(F.lit(seed), *coords)
    return (F.shiftrightunsigned(h, 11).cast("double") + 0.5) / TWO_POW_53


def standard_normal(seed: int, *coords: Column) -> Column:
    """A standard normal draw that is a pure function of ``(seed, coords)``."""
    u1 = _uniform(seed, *coords, F.lit(1))
    u2 = _uniform(seed, *coords, F.lit(2))
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def _steps(spark: SparkSession, n_sensors: int, n_ticks: int, seed: int, num_partitions: int | None = None) -> DataFrame:
    """``k, tick, step`` for every sensor and tick."""
    parts = num_partitions or n_sensors * n_ticks // 200_000 + 1
    return spark.range(0, n_sensors * n_ticks, numPartitions=parts).select(
        (F.col("id") % n_sensors + 1).alias("k"), F.floor(F.col("id") / n_sensors).alias("tick")
    ).withColumn("step", F.round(standard_normal(seed, F.col("k"), F.col("tick")) * STEP_SCALE).cast("bigint"))


def _temperature(seed: int, walk: Column) -> Column:
    return 60.0 + 20.0 * standard_normal(seed, F.col("k"), F.lit(-1)) + walk / float(STEP_SCALE)


def _sensor_id() -> Column:
    return F.concat(F.lit("sensor_"), F.col("k").cast("string")).alias("id")


def last_temperatures(spark: SparkSession, n_sensors: int = 10, n_ticks: int = 1000, seed: int = 42) -> DataFrame:
    """``id, temperature`` at the end of ``random_walk``, from the sum of each sensor's steps."""
    walk = _steps(spark, n_sensors, n_ticks, seed).groupBy("k").agg(F.sum("step").alias("walk"))
    return walk.select(_sensor_id(), _temperature(seed, F.col("walk")).alias("temperature"))


def random_walk(
    spark: SparkSession,
    n_sensors: int = 10,
    n_ticks: int = 1000,
    seed: int = 42,
    start_ms: int = 0,
    block_ticks: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """``id, timestamp (epoch ms), temperature``: ``n_sensors * n_ticks`` rows."""
    block_ticks = block_ticks or max(4096, math.isqrt(n_ticks))
    grid = _steps(spark, n_sensors, n_ticks, seed, num_partitions).withColumn("block", F.floor(F.col("tick") / block_ticks))
    within = grid.withColumn(
        "walk_in_block",
        F.sum("step").over(
            Window.partitionBy("k", "block").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    block_totals = grid.groupBy("k", "block").agg(F.sum("step").alias("block_total"))
    carry = block_totals.select(
        "k",
        "block",
        F.coalesce(
            F.sum("block_total").over(
                Window.partitionBy("k").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("carry"),
    )
    return within.join(carry, ["k", "block"]).select(
        _sensor_id(),
        (F.lit(start_ms) + 1000 * F.col("tick")).cast("bigint").alias("timestamp"),
        _temperature(seed, F.col("carry") + F.col("walk_in_block")).alias("temperature"),
    )


def random_walk_stream(
    spark: SparkSession,
    n_sensors: int = 10,
    seed: int = 42,
    start_ms: int = 0,
) -> DataFrame:
    """The walk as an unbounded stream: one tick (``n_sensors`` rows) per second.

    The rate source numbers rows; a keyed fold keeps each sensor's running sum
    in state, so the stream emits the same values as ``random_walk``.
    """
    from keyflow.streaming.state import walk_state_fold

    ticks = (
        spark.readStream.format("rate")
        .option("rowsPerSecond", n_sensors)
        .load()
        .select(
            (F.col("value") % n_sensors + 1).alias("k"),
            (F.col("value") / n_sensors).cast("bigint").alias("tick"),
        )
    )
    steps = ticks.select(
        "k",
        "tick",
        F.round(standard_normal(seed, F.col("k"), F.col("tick")) * STEP_SCALE).cast("bigint").alias("step"),
        (60.0 + 20.0 * standard_normal(seed, F.col("k"), F.lit(-1))).alias("start"),
    )
    walked = walk_state_fold(steps)
    return walked.select(
        F.concat(F.lit("sensor_"), F.col("k").cast("string")).alias("id"),
        (F.lit(start_ms) + 1000 * F.col("tick")).cast("bigint").alias("timestamp"),
        (F.col("start") + F.col("walk") / float(STEP_SCALE)).alias("temperature"),
    )
