"""The readings topic: one message per ``(kafka_partition, kafka_offset)``.

A consumer can receive a message twice; the copies are identical and share the
partition, offset and broker time. In batch the copies are removed with a
``distinct`` over the columns a job needs: a code-generated hash aggregate
with partial aggregation before the shuffle (``dropDuplicates`` on a subset
would keep ``first`` values of string columns, which plans as a sort-based
aggregate). Streaming jobs remember ranges of offsets, see
``keyflow.streaming.messages``. ``feed_messages`` on a stream, for jobs that hand
their rows on at once, keeps two numbers per message in the state store; a source
that never redelivers needs neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_COLUMNS = ("kafka_partition", "kafka_offset", "broker_ts", "msg_key", "payload")
MESSAGE_KEY = ["kafka_partition", "kafka_offset"]


def feed_messages(feed: DataFrame, columns=FEED_COLUMNS) -> DataFrame:
    """Each message once, with ``columns``; works on batch and streaming frames."""
    feed = feed.select(*columns)
    if feed.isStreaming:
        return feed.dropDuplicates(MESSAGE_KEY)
    return feed.distinct()


def read_kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    streaming: bool = True,
) -> DataFrame:
    """The topic from a Kafka broker, mapped to the feed's columns.

    Needs the Spark Kafka connector on the classpath; the column mapping is the
    same one the table form of the feed uses, so every job runs on either.
    """
    reader = spark.readStream if streaming else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )
