"""Placing readings on partitions: random spread, by sensor, or all in one.

These only change where rows live, never the rows themselves.

* ``spread_evenly``: round-robin repartitioning. Spark sorts each input
  partition before dealing rows out, so a retried task deals them the same
  way, and a hot sensor ends up on every partition.
* ``partition_by_sensor``: all readings of a sensor share a partition, by a
  hash of the id or by a plan that makes the partitions nearly equal. Each
  part has a partition of its own.
* ``single_partition``: one partition for small results that need one writer.
  ``repartition(1)`` shuffles into one task but keeps the upstream stage
  parallel, where ``coalesce(1)`` would run the upstream stage in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_evenly(df: DataFrame, n: int) -> DataFrame:
    return df.repartition(n)


def sensor_part(n: int, key: str = "id"):
    """The partition number in ``[0, n)`` of a key: a non-negative hash modulo ``n``."""
    return F.pmod(F.hash(F.col(key)), F.lit(n)).cast("int")


def partition_by_sensor(df: DataFrame, n: int, key: str = "id", plan: DataFrame | None = None) -> DataFrame:
    """Add ``part`` and place each part in its own partition.

    ``plan`` (the key and ``part``) says which part a sensor goes to. Without it, a hash does.
    """
    part = sensor_part(n, key)
    if plan is not None:
        columns = df.columns
        df = df.join(plan.select(key, F.col("part").alias("_planned")), key, "left")
        df, part = df.select(*columns, F.coalesce("_planned", part).alias("part")), F.col("part")
    return df.withColumn("part", part).repartitionById(n, F.col("part"))


def single_partition(df: DataFrame) -> DataFrame:
    return df.repartition(1)


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per physical partition, for checking a placement."""
    return df.groupBy(F.spark_partition_id().alias("partition")).count()
