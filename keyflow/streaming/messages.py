"""Each message of a topic once, remembered as ranges of offsets.

A consumer can receive a message again at any time. Its offset tells, if one
knows which offsets came before. They are kept as ranges without gaps, cut at
multiples of ``BLOCK``. What a stream remembers so grows with the gaps of the
topic and not with its messages. Nothing is forgotten, so a partition may lag
by any time.

The ranges after each micro-batch are a table that is named by its number. A
repeated batch reads the table before it and overwrites its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.sources.feed import feed_messages
from keyflow.streaming.runner import drain_each_batch

BLOCK = 1 << 16
RANGES = (
    "kafka_partition int, block bigint, first_offset bigint, last_offset bigint,"
    " first_arrival timestamp, last_arrival timestamp, redelivered bigint"
)


def offset_ranges(messages: DataFrame) -> DataFrame:
    """One range for each distinct message of a batch."""
    return (
        messages.groupBy("kafka_partition", "kafka_offset")
        .agg(F.min("broker_ts").alias("arrival"), (F.count(F.lit(1)) - 1).alias("redelivered"))
        .select(
            "kafka_partition",
            F.floor(F.col("kafka_offset") / BLOCK).alias("block"),
            F.col("kafka_offset").alias("first_offset"),
            F.col("kafka_offset").alias("last_offset"),
            F.col("arrival").alias("first_arrival"),
            F.col("arrival").alias("last_arrival"),
            "redelivered",
        )
    )


def merge_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ranges of the same ``keys`` that touch or overlap as one. What they cover twice came again."""
    in_order = Window.partitionBy(*keys).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int")
    run = F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    first, last = F.min("first_offset"), F.max("last_offset")
    received = F.sum(F.col("last_offset") - F.col("first_offset") + 1 + F.col("redelivered"))
    return (
        ranges.withColumn("starts", starts)
        .withColumn("run", run)
        .groupBy(*keys, "run")
        .agg(
            first.alias("first_offset"),
            last.alias("last_offset"),
            F.min_by("first_arrival", "first_offset").alias("first_arrival"),
            F.max_by("last_arrival", "last_offset").alias("last_arrival"),
            (received - (last - first + 1)).alias("redelivered"),
        )
        .drop("run")
    )


def new_messages(batch: DataFrame, known: DataFrame) -> DataFrame:
    """The messages of ``batch``, each once, without those in ``known`` ranges."""
    seen = known.select("kafka_partition", "block", "first_offset", "last_offset").alias("seen")
    messages = feed_messages(batch).withColumn("block", F.floor(F.col("kafka_offset") / BLOCK)).alias("new")
    same = (
        (F.col("new.kafka_partition") == F.col("seen.kafka_partition"))
        & (F.col("new.block") == F.col("seen.block"))
        & F.col("new.kafka_offset").between(F.col("seen.first_offset"), F.col("seen.last_offset"))
    )
    return messages.join(seen, same, "left_anti").drop("block")


def drain_messages(feed: DataFrame, handle: Callable[[DataFrame, int], None] | None, base: str) -> DataFrame:
    """Hands the new messages of every micro-batch to ``handle``, and returns the ranges of all offsets so far."""
    spark = feed.sparkSession

    def ranges(batch_id: int) -> DataFrame:
        if batch_id < 0:
            return spark.createDataFrame([], RANGES)
        return spark.read.schema(RANGES).parquet(f"{base}/offsets/batch={batch_id}")

    def once(batch: DataFrame, batch_id: int) -> None:
        known = ranges(batch_id - 1)
        merged = merge_ranges(offset_ranges(batch).unionByName(known), ["kafka_partition", "block"])
        merged.write.mode("overwrite").parquet(f"{base}/offsets/batch={batch_id}")
        if handle:
            handle(new_messages(batch, known), batch_id)

    drain_each_batch(feed, once, f"{base}/checkpoint")
    return ranges(spark.read.parquet(f"{base}/offsets").agg(F.max("batch")).first()[0])


def with_gaps(ranges: DataFrame) -> DataFrame:
    """``ranges`` across all blocks, each with ``missing_before``: the offsets between it and the one before."""
    whole = merge_ranges(ranges, ["kafka_partition"])
    before = F.lag("last_offset").over(Window.partitionBy("kafka_partition").orderBy("first_offset"))
    return whole.withColumn("missing_before", F.col("first_offset") - before - 1)
