"""Running results over a stream that equal those of the batch jobs, with no key in one task.

Each micro-batch runs a batch operator on its rows and merges what the earlier
ones left behind: a *carried* table with a few rows per key. What a batch needs
from the one before, and all that it writes, lies in tables under ``base`` that
are named by the batch's number. A batch that is repeated after a failure reads
the same tables and overwrites its own.

Partitions of a topic lag behind each other, so a micro-batch can hold readings
that arrived before those of an earlier one. In a partition the broker's clock
never goes back. Arrival order is therefore complete up to the lowest of the
partitions' newest times. Readings from there on are *held* for the next batch.
The result adds them, as if the input ended here, without letting go of them. A
partition counts from its first reading on. One that falls silent would hold up
all others; ``idle_seconds`` says how far it may fall behind before they go on
without it. Its later readings then count as arriving when they come.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.order import ARRIVAL_COLS, hottest_first_key
from keyflow.operators import count_windows, rolling, words
from keyflow.operators.parsing import feed_readings
from keyflow.operators.scan import chunk_seconds_for
from keyflow.session import stored
from keyflow.streaming.messages import drain_messages
from keyflow.streaming.runner import drain_each_batch

#: One sensor may hold up to this share of all readings.
HOT_KEY_SHARE = 1 / 3

#: ``step(rows, carried)`` gives the rows' results and the new carried table.
Step = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]


def _empty(df: DataFrame, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema)


def drain_readings(
    feed: DataFrame,
    step: Step,
    carried_schema: str,
    base: str,
    at_end: Callable[[DataFrame], DataFrame] | None = None,
    idle_seconds: int | None = None,
) -> DataFrame:
    """The results of ``step`` over all readings of a topic's stream so far, taken in arrival order.

    ``at_end`` gives the results that are due if the input ends here, from the carried table.
    """
    spark = feed.sparkSession

    def table(name: str, batch_id: int) -> DataFrame:
        return spark.read.parquet(f"{base}/{name}/batch={batch_id}")

    def write(df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{base}/{name}/batch={batch_id}")

    def split(batch_id: int) -> tuple[DataFrame, DataFrame]:
        """The batch's readings whose order is complete, and those held."""
        newest = table("newest", batch_id)
        if idle_seconds is not None:
            last = newest.agg(F.max("newest")).first()[0]
            newest = newest.where(F.col("newest") >= F.lit(last) - idle_seconds * 1_000_000)
        complete = F.lit(newest.agg(F.min("newest")).first()[0])
        rows, arrival = table("arrived", batch_id), F.unix_micros("broker_ts")
        return rows.where(arrival < complete), rows.where(arrival >= complete)

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = feed_readings(batch, dedup=False).select("kafka_partition", "kafka_offset", "broker_ts", "id", "ts", "temperature")
        if batch_id:
            arrived = arrived.unionByName(split(batch_id - 1)[1])
        write(arrived, "arrived", batch_id)
        newest = table("arrived", batch_id).select("kafka_partition", F.unix_micros("broker_ts").alias("newest"))
        no_partition = spark.createDataFrame([(None, None)], newest.schema)  # so that every batch leaves a row
        newest = newest.unionByName(table("newest", batch_id - 1) if batch_id else no_partition)
        write(newest.groupBy("kafka_partition").agg(F.max("newest").alias("newest")), "newest", batch_id)
        carried = table("carried", batch_id - 1) if batch_id else _empty(batch, carried_schema)
        results, left = step(split(batch_id)[0], carried)
        write(results, "results", batch_id)
        write(left, "carried", batch_id)

    drain_messages(feed, handle, base)
    last = spark.read.parquet(f"{base}/newest").agg(F.max("batch")).first()[0]
    held = stored(split(last)[1], "held_readings")  # mostly few of those that arrived, and a step reads them several times
    rest, left = step(held, table("carried", last))
    results = spark.read.parquet(f"{base}/results").drop("batch").unionByName(rest)
    return results.unionByName(at_end(left)) if at_end else results


def _chunk(rows: DataFrame) -> int:
    return chunk_seconds_for(rows, "broker_ts", key_share=HOT_KEY_SHARE)


HOTTEST = "id string, earlier struct<k_temp: double, k_us: bigint, k_part: int, k_off: bigint, ts: bigint>"


def hottest_step(rows: DataFrame, carried: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per reading, the hottest one of its sensor so far. Carries the hottest reading of each sensor."""
    best = rolling.with_hottest(rows, _chunk(rows)).join(carried, "id", "left")
    results = rolling.hottest_columns(best.withColumn("best", F.greatest("best", "earlier")))
    keys = rows.select("id", hottest_first_key("ts").alias("earlier")).unionByName(carried)
    return results, keys.groupBy("id").agg(F.max("earlier").alias("earlier"))


LAST_READINGS = "id string, n bigint, temperature double"


def count_window_step(size: int, slide: int) -> Step:
    """Sliding count-window means. Carries the last ``size`` readings of each sensor with their ranks."""

    def step(rows: DataFrame, carried: DataFrame) -> tuple[DataFrame, DataFrame]:
        seen = carried.groupBy("id").agg(F.max("n").alias("seen"))
        ranked = stored(  # read for the means and for what is carried on
            rolling.arrival_rank(rows.select("id", "temperature", *ARRIVAL_COLS), _chunk(rows))
            .join(seen, "id", "left")
            .select("id", (F.col("n") + F.coalesce("seen", F.lit(0))).alias("n"), "temperature")
            .unionByName(carried),
            "ranked_readings",
        )
        means = count_windows.sliding_count_mean(ranked, size, slide).join(seen, "id", "left")
        newest_first = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("n")))
        last = ranked.withColumn("place", newest_first).where(F.col("place") <= size)
        return means.where("seen IS NULL OR n > seen").drop("seen"), last.drop("place")

    return step


def drain_word_counts(tokens: DataFrame, base: str) -> DataFrame:
    """Per token of a stream, the count of its word so far.

    Tokens count in ``(file_path, line_no, token_pos)`` order within a
    micro-batch, and after those of earlier ones.
    """
    spark = tokens.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select("file_path", "line_no", "token_pos", "word").write.mode("overwrite").parquet(
            f"{base}/arrived/batch={batch_id}"
        )
        arrived = spark.read.parquet(f"{base}/arrived/batch={batch_id}")
        earlier = (
            spark.read.parquet(f"{base}/totals/batch={batch_id - 1}") if batch_id else _empty(batch, "word string, seen bigint")
        )
        counted = words.running_word_counts(arrived).join(earlier, "word", "left")
        counted.select(
            "file_path", "line_no", "token_pos", "word", (F.col("count") + F.coalesce("seen", F.lit(0))).alias("count")
        ).write.mode("overwrite").parquet(f"{base}/results/batch={batch_id}")
        totals = words.word_counts(arrived).withColumnRenamed("count", "seen").unionByName(earlier)
        totals.groupBy("word").agg(F.sum("seen").alias("seen")).write.mode("overwrite").parquet(
            f"{base}/totals/batch={batch_id}"
        )

    drain_each_batch(tokens, handle, f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/results").drop("batch")


def merge_latest(batch: DataFrame, batch_id: int, base: str) -> DataFrame:
    """The last-arriving reading of every sensor up to this micro-batch, kept in a table under ``base``.

    Each value keeps its place in arrival order, so an older reading in a later
    batch does not replace it.
    """
    known = batch
    if batch_id:
        earlier = batch.sparkSession.read.parquet(f"{base}/batch={batch_id - 1}")
        known = batch.select(*earlier.columns).unionByName(earlier)
    path = f"{base}/batch={batch_id}"
    rolling.latest_readings(known).write.mode("overwrite").parquet(path)
    return batch.sparkSession.read.parquet(path)
