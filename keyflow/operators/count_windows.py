"""Count windows per sensor: windows of the last N readings instead of N seconds.

Both forms start from the arrival rank ``n`` (``rolling.arrival_rank``), so no
task needs a whole sensor:

* sliding ``(size, slide)``: ranks are cut into blocks, and only the last
  ``size - 1`` readings of a block are repeated in the next one. A row frame
  then holds the last ``size`` readings at every reading;
* tumbling ``size``: block ``(n - 1) div size + 1``, kept only when full.

The mean adds temperatures left to right in arrival order (IEEE arithmetic,
so NaN and infinities propagate), as an incremental sum-and-count does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Readings of a sensor that one task orders at a time.
BLOCK = 1 << 16


def _mean(temperatures: Column) -> Column:
    return F.aggregate(temperatures, F.lit(0.0), lambda total, x: total + x) / F.size(temperatures)


def sliding_count_mean(ranked: DataFrame, size: int = 10, slide: int = 2) -> DataFrame:
    """``id, n, window_rows, mean_temperature`` at every ``slide``-th reading."""
    width = max(BLOCK, size)
    own = F.floor((F.col("n") - 1) / width)
    also_next = (F.col("n") - 1) % width > width - size
    blocks = F.when(also_next, F.array(own, own + 1)).otherwise(F.array(own))
    last = Window.partitionBy("id", "block").orderBy("n").rowsBetween(1 - size, 0)
    return (
        ranked.select("id", "n", "temperature", F.explode(blocks).alias("block"))
        .withColumn("last", F.collect_list("temperature").over(last))
        .where((F.col("block") == own) & (F.col("n") % slide == 0))
        .select("id", "n", F.size("last").alias("window_rows"), _mean(F.col("last")).alias("mean_temperature"))
    )


def tumbling_count_mean(ranked: DataFrame, size: int = 5) -> DataFrame:
    """``id, block, mean_temperature`` for every complete block of ``size`` readings."""
    blocks = ranked.withColumn("block", ((F.col("n") - 1) / size).cast("bigint") + 1)
    grouped = blocks.groupBy("id", "block").agg(F.collect_list(F.struct("n", "temperature")).alias("members"))
    in_order = F.array_sort("members")["temperature"]
    return grouped.where(F.size("members") == size).select("id", "block", _mean(in_order).alias("mean_temperature"))
