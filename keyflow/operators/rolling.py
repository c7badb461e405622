"""Per-reading (rolling) aggregates per sensor in arrival order.

Each reading gets a value computed over its sensor's readings up to and
including it. All three rolling maxima and the arrival rank use the chunked
scan of ``keyflow.operators.scan``, chunked by five-minute spans of arrival,
so a hot sensor is spread over many tasks (a sensor with a tenth of 10^12
readings over 30 days puts about 12 million rows in one chunk). Ties on temperature go to the earliest
arrival; NaN sorts above every number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.order import ARRIVAL_COLS, arrival_key, hottest_first_key
from keyflow.operators.scan import running_aggregates, time_chunk
from keyflow.operators.time_windows import Aggregate
from keyflow.session import materialize

DEFAULT_CHUNK_SECONDS = 300
#: Accumulators of a user's own fold that are merged at a time.
FOLD_BLOCK = 64


def _arrival_order():
    return [F.col(c) for c in ARRIVAL_COLS]


def with_hottest(readings: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Add ``best``: the hottest reading so far of the sensor, as its ``hottest_first_key``."""
    return running_aggregates(
        readings,
        ["id"],
        _arrival_order(),
        time_chunk("broker_ts", chunk_seconds),
        {"best": ("max", hottest_first_key("ts"))},
    )


def max_record_so_far(readings: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """The whole hottest reading so far per sensor, earliest arrival on ties."""
    return hottest_columns(with_hottest(readings, chunk_seconds))


def hottest_columns(with_best: DataFrame) -> DataFrame:
    return with_best.select(
        "kafka_partition",
        "kafka_offset",
        "id",
        F.col("best.ts").alias("max_ts"),
        F.col("best.k_temp").alias("max_temperature"),
    )


def max_with_first_fields(readings: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Highest temperature so far, with the timestamp of the sensor's first reading."""
    first = F.struct(arrival_key().alias("a"), F.col("ts").alias("ts"))
    out = running_aggregates(
        readings,
        ["id"],
        _arrival_order(),
        time_chunk("broker_ts", chunk_seconds),
        {"max_temperature": ("max", F.col("temperature")), "first": ("min", first)},
    )
    return out.select("kafka_partition", "kafka_offset", "id", F.col("first.ts").alias("first_ts"), "max_temperature")


def reduce_max(readings: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Highest temperature so far beside the reading's own timestamp."""
    out = running_aggregates(
        readings,
        ["id"],
        _arrival_order(),
        time_chunk("broker_ts", chunk_seconds),
        {"max_temperature": ("max", F.col("temperature"))},
    )
    return out.select("kafka_partition", "kafka_offset", "id", "ts", "max_temperature")


def arrival_rank(readings: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Add ``n``: the reading's 1-based position among its sensor's arrivals."""
    return running_aggregates(
        readings,
        ["id"],
        _arrival_order(),
        time_chunk("broker_ts", chunk_seconds),
        {"n": ("count", F.lit(1))},
    )


def rolling_fold(
    readings: DataFrame, fold: Aggregate, name: str, chunk_seconds: int = DEFAULT_CHUNK_SECONDS
) -> DataFrame:
    """Per reading, the user's own fold of its sensor's readings so far, as column ``name``.

    ``fold.merge`` must be associative. Then the readings of a busy sensor fold
    in blocks, the blocks' totals in blocks again, and so on.
    """
    reading = F.struct("ts", "temperature", "broker_ts", "kafka_partition", "kafka_offset")
    ranked = arrival_rank(readings, chunk_seconds).select(
        "kafka_partition", "kafka_offset", "id", "n", fold.add(fold.empty, reading).alias("sum")
    )
    return _prefixes(ranked, fold.merge).select(
        "kafka_partition", "kafka_offset", "id", fold.result(F.col("sum")).alias(name)
    )


def _prefixes(items: DataFrame, merge: Callable[[Column, Column], Column]) -> DataFrame:
    """``items`` with each ``sum`` merged with those of the id's lower ``n``, which counts from 1 without gaps."""
    in_block = Window.partitionBy("id", "block").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.aggregate(F.slice("sums", 2, FOLD_BLOCK), F.col("sums")[0], merge)
    local = materialize(  # read for the totals and for the result
        items.withColumn("block", F.floor((F.col("n") - 1) / FOLD_BLOCK))
        .withColumn("sums", F.collect_list("sum").over(in_block))
        .withColumn("sum", merged)
        .drop("sums")
    )
    totals = local.where(F.col("n") % FOLD_BLOCK == 0).select("id", (F.col("block") + 1).alias("n"), "sum")
    if totals.isEmpty():
        return local.drop("block")
    before = _prefixes(totals, merge).select("id", F.col("n").alias("block"), F.col("sum").alias("before"))
    total = F.when(F.col("before").isNull(), F.col("sum")).otherwise(merge(F.col("before"), F.col("sum")))
    return local.join(before, ["id", "block"], "left").withColumn("sum", total).drop("block", "before")


def latest_readings(readings: DataFrame) -> DataFrame:
    """The last-arriving reading of each sensor, whatever its timestamp, with its place in arrival order.

    A maximum of a struct that begins with the arrival columns: a partial
    aggregate runs before the shuffle, so a hot sensor costs one row per map task.
    """
    last = F.max(F.struct(*ARRIVAL_COLS, "ts", "temperature")).alias("last")
    return readings.groupBy("id").agg(last).select("id", "last.*")


def latest_per_sensor(readings: DataFrame) -> DataFrame:
    """``id, ts, temperature, broker_ts`` of the last-arriving reading of each sensor."""
    return latest_readings(readings).select("id", "ts", "temperature", "broker_ts")
