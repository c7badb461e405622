"""Routing readings by a temperature threshold: split, connect and union.

A reading is ``high`` when ``temperature > threshold`` and it is not NaN
(Spark orders NaN above every number, the JVM comparison does not), so 30.0
and NaN are ``low`` and +Infinity is ``high``. All outputs come from one
projection of the input; no output needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGH_STATUS = "high temp warning"
LOW_STATUS = "normal"


def is_high(threshold: float = 30.0) -> Column:
    return (F.col("temperature") > F.lit(threshold)) & ~F.isnan("temperature")


def side_tag(threshold: float = 30.0) -> Column:
    return F.when(is_high(threshold), F.lit("high")).otherwise(F.lit("low"))


def split_outputs(readings: DataFrame, threshold: float = 30.0, columns=("kafka_partition", "kafka_offset", "id", "ts", "temperature")) -> DataFrame:
    """Each reading twice: ``output`` = ``all``, then ``high`` or ``low``."""
    return readings.select(*columns, F.explode(F.array(F.lit("all"), side_tag(threshold))).alias("output"))


def side_output(split: DataFrame, name: str) -> DataFrame:
    return split.where(F.col("output") == name).drop("output")


def union_high_low(split: DataFrame) -> DataFrame:
    """The high and low side outputs merged back by column name, duplicates kept."""
    return side_output(split, "high").unionByName(side_output(split, "low"))


def connect_status(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """One status row per reading: warnings keep the temperature, normal rows do not."""
    high = is_high(threshold)
    return readings.select(
        "kafka_partition",
        "kafka_offset",
        "id",
        F.when(high, F.col("temperature")).cast("double").alias("temperature"),
        F.when(high, F.lit(HIGH_STATUS)).otherwise(F.lit(LOW_STATUS)).alias("status"),
    )
