"""Percentiles from small summaries that can be merged.

A summary is a KLL sketch of the temperatures, some kilobytes however many they
are. Sketches leave NaN out. As it stands above all other temperatures here, it
goes in as infinity, and infinity as the largest finite number.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.order import epoch_day

#: Keeps ranks within about 0.4% of the readings.
SKETCH_SIZE = 800
SHARES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
LARGEST, INFINITY, NAN = sys.float_info.max, float("inf"), float("nan")


def daily_summaries(readings: DataFrame) -> DataFrame:
    """``id, day, readings, sketch`` of each sensor's readings on each day of event time."""
    t = F.col("temperature")
    number = F.when(F.isnan(t), INFINITY).when(t == INFINITY, LARGEST).otherwise(t)
    return (
        readings.where("event_time IS NOT NULL")
        .groupBy("id", epoch_day(F.col("ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double(number, F.lit(SKETCH_SIZE)).alias("sketch"))
    )


def merged_summaries(daily: DataFrame) -> DataFrame:
    """The same for each sensor's whole history, with a null day."""
    return daily.groupBy("id").agg(
        F.lit(None).cast("date").alias("day"),
        F.sum("readings").alias("readings"),
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"),
    )


def percentiles(summaries: DataFrame, shares: dict[str, float] | None = None) -> DataFrame:
    """``id, day, readings`` and a column for each share of the readings in rising order."""

    def at(share: float) -> Column:
        number = F.kll_sketch_get_quantile_double("sketch", F.lit(share))
        return F.when(number == INFINITY, NAN).when(number == LARGEST, INFINITY).otherwise(number)

    return summaries.select("id", "day", "readings", *[at(s).alias(name) for name, s in (shares or SHARES).items()])
