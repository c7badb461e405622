"""Streaming jobs, each run to completion over the tables of a data folder.

Every job reads its table as a file stream, keeps its progress and state in a
checkpoint under ``base`` (a fresh folder under the session's checkpoint
folder unless given), writes to a sink there, and returns the sink's content.
Called again with the same ``base`` after new input files arrive, a job
resumes from its checkpoint without losing or repeating input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.order import epoch_day
from keyflow.operators import parsing, routing, time_windows
from keyflow.operators.words import line_tokens, word_counts_from_lines
from keyflow.plans import inputs
from keyflow.session import job_folder
from keyflow.sinks.atomic import WholeBatches, deliver, delivered
from keyflow.sinks.relational import upserted_table
from keyflow.sources.landing import landed_lines
from keyflow.sources.tables import table_stream
from keyflow.streaming import carried, windowed
from keyflow.streaming.messages import drain_messages, with_gaps
from keyflow.streaming.runner import drain_each_batch, drain_to_files

READING_COLS = ["kafka_partition", "kafka_offset", "id", "ts", "temperature"]
READING_SCHEMA = "kafka_partition int, kafka_offset bigint, id string, ts bigint, temperature double"


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, inputs.FEED)


def stream_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings of the topic as a stream, each message once."""
    return parsing.feed_readings(_feed_stream(spark, data_dir))


def feed_consume_raw(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Land every message of the topic once, unchanged, in a raw table partitioned by arrival date."""
    base = base or job_folder(spark, "feed_consume_raw")

    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("arrival_date", epoch_day(F.unix_seconds("broker_ts")))
        dated.write.mode("overwrite").partitionBy("arrival_date").parquet(f"{base}/table/batch={batch_id}")

    drain_messages(_feed_stream(spark, data_dir), handle, base)
    return spark.read.parquet(f"{base}/table").select(
        "kafka_partition", "kafka_offset", "broker_ts", "msg_key", "payload", "arrival_date"
    )


def feed_parse_stream(spark: SparkSession, data_dir: str, base: str) -> None:
    """Parse the topic as a stream into a reading table (by event date) and a quarantine."""

    def handle(messages: DataFrame, batch_id: int) -> None:
        batch = parsing.parse_feed(messages).persist()
        try:
            valid = batch.where(F.col("reason").isNull()).select(*parsing.READING_COLUMNS)
            parsing.with_event_date(valid).write.mode("overwrite").partitionBy("event_date").parquet(
                f"{base}/readings/batch={batch_id}"
            )
            batch.where(F.col("reason").isNotNull()).select(
                "kafka_partition", "kafka_offset", "broker_ts", "payload", "reason"
            ).write.mode("overwrite").parquet(f"{base}/rejects/batch={batch_id}")
        finally:
            batch.unpersist()

    drain_messages(_feed_stream(spark, data_dir), handle, base)


def feed_offset_ranges(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """The unbroken ranges of offsets that arrived per partition, and how many are missing before each."""
    base = base or job_folder(spark, "feed_offset_ranges")
    return with_gaps(drain_messages(_feed_stream(spark, data_dir), None, base)).select(
        "kafka_partition", "first_offset", "last_offset", "first_arrival", "last_arrival", "redelivered", "missing_before"
    )


def window_firing_stream(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Every result of the late-tolerant window minimum as the stream brings it, one at each late reading."""
    base = base or job_folder(spark, "window_firing_stream")
    return carried.drain_readings(
        _feed_stream(spark, data_dir), windowed.firing_step(), windowed.FIRING_WINDOWS, base, windowed.firings_at_end
    )


def landing_file_stream_ingest(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Land every line of the landing files once, with file path and line number."""
    base = base or job_folder(spark, "landing_file_stream_ingest")
    lines = landed_lines(table_stream(spark, data_dir, inputs.LANDING))
    drain_to_files(lines, f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table").select("file_path", "line_no", "line", "file_mtime")


def word_count_stream_totals(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Total count per word over a stream of lines, the result table replaced after each batch."""
    base = base or job_folder(spark, "word_count_stream_totals")
    counts = word_counts_from_lines(table_stream(spark, data_dir, inputs.PROSE))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/table")

    drain_each_batch(counts, handle, f"{base}/checkpoint", output_mode="complete")
    return spark.read.parquet(f"{base}/table")


def word_running_count_stream(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Per token occurrence of a line stream, the running count of its word."""
    base = base or job_folder(spark, "word_running_count_stream")
    tokens = line_tokens(table_stream(spark, data_dir, inputs.PROSE))
    return carried.drain_word_counts(tokens, base)


def rolling_max_stream(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Per reading of the topic stream, the hottest reading of its sensor so far."""
    base = base or job_folder(spark, "rolling_max_stream")
    return carried.drain_readings(_feed_stream(spark, data_dir), carried.hottest_step, carried.HOTTEST, base)


def count_window_mean_stream(spark: SparkSession, data_dir: str, size: int = 10, slide: int = 2, base: str | None = None) -> DataFrame:
    """Sliding count-window means of the topic stream, from each sensor's count and last readings."""
    base = base or job_folder(spark, "count_window_mean_stream")
    step = carried.count_window_step(size, slide)
    return carried.drain_readings(_feed_stream(spark, data_dir), step, carried.LAST_READINGS, base)


def high_low_split_stream(spark: SparkSession, data_dir: str, threshold: float = 30.0, base: str | None = None) -> DataFrame:
    """The main, high and low outputs of the topic stream, each in its own sink folder."""
    base = base or job_folder(spark, "high_low_split_stream")

    def handle(messages: DataFrame, batch_id: int) -> None:
        batch = parsing.feed_readings(messages, dedup=False).select(*READING_COLS).persist()
        try:
            tagged = batch.withColumn("_side", routing.side_tag(threshold))
            batch.write.mode("overwrite").parquet(f"{base}/all/batch={batch_id}")
            tagged.where(F.col("_side") == "high").drop("_side").write.mode("overwrite").parquet(
                f"{base}/high/batch={batch_id}"
            )
            tagged.where(F.col("_side") == "low").drop("_side").write.mode("overwrite").parquet(
                f"{base}/low/batch={batch_id}"
            )
        finally:
            batch.unpersist()

    drain_messages(_feed_stream(spark, data_dir), handle, base)
    outputs = [
        spark.read.parquet(f"{base}/{name}").select(*READING_COLS).withColumn("output", F.lit(name))
        for name in ("all", "high", "low")
    ]
    return outputs[0].unionByName(outputs[1]).unionByName(outputs[2])


def readings_atomic_sink(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Readings of the topic stream in a table that shows every micro-batch whole or not at all, each once."""
    base = base or job_folder(spark, "readings_atomic_sink")
    spark.dataSource.register(WholeBatches)  # micro-batches find only what was there before the stream began

    def handle(messages: DataFrame, batch_id: int) -> None:
        deliver(parsing.feed_readings(messages, dedup=False).select(*READING_COLS), f"{base}/table", batch_id)

    drain_messages(_feed_stream(spark, data_dir), handle, base)
    return delivered(spark, f"{base}/table", READING_SCHEMA)


def latest_temp_upsert_stream(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Merge each micro-batch's latest temperature per sensor into the table, one version per batch.

    A version is the first table with the last arrival of every sensor so far
    merged in, so replaying a batch rewrites the same version and changes nothing.
    """
    base = base or job_folder(spark, "latest_temp_upsert_stream")

    def handle(messages: DataFrame, batch_id: int) -> None:
        latest = carried.merge_latest(parsing.feed_readings(messages, dedup=False), batch_id, f"{base}/latest")
        merged = upserted_table(inputs.sensor_temp(spark, data_dir), latest)
        merged.write.mode("overwrite").parquet(f"{base}/table/version={batch_id}")

    drain_messages(_feed_stream(spark, data_dir), handle, base)
    versions = spark.read.parquet(f"{base}/table")
    last = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == last).drop("version")


def session_window_stream(
    spark: SparkSession, data_dir: str, gap_seconds: int = 60, delay_seconds: int = 2, base: str | None = None
) -> DataFrame:
    """Event-time sessions of the topic stream, each once the watermark closes it, and readings too late for theirs."""
    base = base or job_folder(spark, "session_window_stream")
    step = windowed.session_step(gap_seconds, delay_seconds)
    return carried.drain_readings(_feed_stream(spark, data_dir), step, windowed.OPEN_SESSIONS, base)


def window_min_stream_late_output(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Updated window minima as readings arrive, and too-late readings in a separate output."""
    base = base or job_folder(spark, "window_min_stream_late_output")
    return carried.drain_readings(
        _feed_stream(spark, data_dir), windowed.window_minimum_step(), windowed.OPEN_WINDOWS, base
    )


def processing_time_window_count_live(
    spark: SparkSession, data_dir: str, size_seconds: int = 15, base: str | None = None
) -> DataFrame:
    """Readings per sensor in windows of the running job's own clock, read once per micro-batch."""
    base = base or job_folder(spark, "processing_time_window_count_live")

    def handle(messages: DataFrame, batch_id: int) -> None:
        counts = time_windows.live_clock_window_counts(parsing.feed_readings(messages, dedup=False), size_seconds)
        counts.write.mode("overwrite").parquet(f"{base}/counts/batch={batch_id}")

    drain_messages(_feed_stream(spark, data_dir), handle, base)
    counts = spark.read.parquet(f"{base}/counts")
    return counts.groupBy("id", "window_end_ms").agg(F.sum("count").alias("count"))


def rolling_sum_per_word_stream(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Once per micro-batch of a line stream, the total so far of every word in it.

    Spark keeps the totals in its state store. A micro-batch that is repeated
    after a failure overwrites its own folder.
    """
    base = base or job_folder(spark, "rolling_sum_per_word_stream")
    counts = word_counts_from_lines(table_stream(spark, data_dir, inputs.PROSE))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/table/batch={batch_id}")

    drain_each_batch(counts, handle, f"{base}/checkpoint", output_mode="update")
    return spark.read.parquet(f"{base}/table").select(F.col("batch").cast("bigint").alias("batch"), "word", "count")
