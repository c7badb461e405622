"""Whole sensors dealt to parts of nearly equal size.

The busiest sensors are dealt first, each to the part that is lightest so far.
The plan only needs to know how many sensors have each number of readings. These
numbers are few, since many different ones would take very many readings.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.scan import running_aggregates
from keyflow.session import materialize

RANK_CHUNKS = 1024


def deal(weights: dict[int, int], n_parts: int) -> list[tuple[int, int, int, int]]:
    """Rows of ``(weight, first, end, part)``: where the items of each weight go, by their rank among equals.

    ``weights`` has the number of items of each weight.
    """
    loads = np.zeros(n_parts, np.int64)
    plan = []
    for weight in sorted(weights, reverse=True):
        left = weights[weight]

        def taken(level: int) -> np.ndarray:
            """How many items each part takes if it takes them as long as its load is at most ``level``."""
            return np.maximum(0, (level - loads) // weight + 1)

        low, high = int(loads.min()) - 1, int(loads.min()) + left * weight
        while low < high:  # the highest level that the items suffice for
            middle = (low + high + 1) // 2
            low, high = (middle, high) if taken(middle).sum() <= left else (low, middle - 1)
        counts = taken(low)
        next_parts = np.flatnonzero(taken(low + 1) > counts)
        counts[next_parts[: left - counts.sum()]] += 1
        ends = np.cumsum(counts)
        plan += [(weight, int(end - n), int(end), part) for part, (n, end) in enumerate(zip(counts, ends)) if n]
        loads += counts * weight
    return plan


def balanced_parts(readings: DataFrame, n_parts: int) -> DataFrame:
    """``id, readings, part``: each sensor with its number of readings and its part."""
    counts = materialize(readings.groupBy("id").agg(F.count(F.lit(1)).alias("readings")))
    weights = {r["readings"]: r["n"] for r in counts.groupBy("readings").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = readings.sparkSession.createDataFrame(deal(weights, n_parts), "readings bigint, first bigint, end bigint, part int")
    chunk = F.pmod(F.xxhash64("id"), F.lit(RANK_CHUNKS))
    ranked = running_aggregates(counts, ["readings"], [F.col("id")], chunk, {"rank": ("count", F.lit(1))}, inclusive=False)
    in_run = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    return ranked.join(plan, "readings").where(in_run).select("id", "readings", "part")


def write_parts(readings: DataFrame, parts: DataFrame, folder: str) -> None:
    """Writes the readings to a folder for each part. Any task can write to any part, so a busy one holds up no task."""
    readings.join(parts.select("id", "part"), "id").write.partitionBy("part").parquet(folder)
