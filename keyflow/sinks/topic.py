"""Message-topic sinks: the text of each message, and publishing it.

The payloads are built from Column expressions. ``reading_text`` is a
reading's record text, ``SensorReading{id='x', timestamp=1, temperature=2.0}``;
``status_text`` is the tuple text of the high/low status stream,
``(id,35.2,high temp warning)`` or ``(id,normal)``. Doubles are rendered as
Java's ``Double.toString`` does, which is what Spark's string cast does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import java_double_text
from keyflow.operators.routing import HIGH_STATUS, LOW_STATUS, is_high


def reading_text(id_col: str = "id", ts_col: str = "ts", temp_col: str = "temperature") -> Column:
    return F.concat(
        F.lit("SensorReading{id='"),
        F.col(id_col),
        F.lit("', timestamp="),
        F.col(ts_col).cast("string"),
        F.lit(", temperature="),
        java_double_text(temp_col),
        F.lit("}"),
    )


def status_text(threshold: float = 30.0) -> Column:
    return F.when(
        is_high(threshold),
        F.concat(F.lit("("), F.col("id"), F.lit(","), java_double_text("temperature"), F.lit(f",{HIGH_STATUS})")),
    ).otherwise(F.concat(F.lit("("), F.col("id"), F.lit(f",{LOW_STATUS})")))


def reading_messages(readings: DataFrame) -> DataFrame:
    """``kafka_partition, kafka_offset, value``: one record-text message per reading."""
    return readings.select("kafka_partition", "kafka_offset", reading_text().alias("value"))


def status_messages(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """``kafka_partition, kafka_offset, value``: one status-tuple message per reading."""
    return readings.select("kafka_partition", "kafka_offset", status_text(threshold).alias("value"))


def publish_stream(
    messages: DataFrame,
    bootstrap_servers: str,
    topic: str,
    checkpoint: str,
    available_now: bool = False,
):
    """Publish a streaming frame's ``value`` column, unkeyed, with Spark's Kafka sink.

    Needs the Spark Kafka connector on the classpath. Progress is kept in
    ``checkpoint``, so a restart resumes where the last committed batch ended.
    """
    writer = (
        messages.select(F.col("value").cast("string").alias("value"))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def publish_batch(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish a batch frame's ``value`` column with Spark's Kafka writer."""
    (
        messages.select(F.col("value").cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
