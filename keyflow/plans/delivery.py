"""Delivery jobs: payloads for topics, hashes, search indexes and relational upserts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.rolling import latest_per_sensor
from keyflow.plans import inputs
from keyflow.sinks import keyvalue, relational, search, topic
from keyflow.sources import generator
from keyflow.streaming.runner import drain_each_batch


def reading_text_to_kafka(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading rendered as its record text, the message value for the output topic."""
    return topic.reading_messages(inputs.readings(spark, data_dir))


def high_temp_warnings_to_kafka(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """Each reading rendered as a status tuple, warning or normal, for the output topic."""
    return topic.status_messages(inputs.readings(spark, data_dir), threshold)


def publish_reading_text(readings: DataFrame, publish: Callable[[DataFrame], None], checkpoint: str) -> None:
    """Publish the record text of every reading of a stream that its checkpoint does not yet count as sent.

    ``publish`` sends one batch of messages, as ``topic.publish_batch`` does
    for a given topic. A batch that fails midway is sent again whole.
    """
    drain_each_batch(topic.reading_messages(readings), lambda batch, _: publish(batch), checkpoint)


def publish_warnings(
    readings: DataFrame, publish: Callable[[DataFrame], None], checkpoint: str, threshold: float = 30.0
) -> None:
    """As ``publish_reading_text``, with every reading's status, warning or normal."""
    drain_each_batch(topic.status_messages(readings, threshold), lambda batch, _: publish(batch), checkpoint)


def index_readings(readings: DataFrame, send: Callable[[str], None], checkpoint: str) -> None:
    """Index every reading of a stream in bulk requests; documents sent again overwrite themselves."""
    documents = search.with_document_id(search.search_documents(readings))
    drain_each_batch(documents, lambda batch, _: search.write_bulk(batch, send), checkpoint)


def latest_temp_hash_sink(spark: SparkSession, data_dir: str, hash_name: str = "senor_temp") -> DataFrame:
    """The hash fields left after writing every reading in arrival order."""
    return keyvalue.hash_fields(inputs.readings_with_copies(spark, data_dir), hash_name)


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One all-text search document per reading."""
    return search.search_documents(inputs.readings(spark, data_dir))


def jdbc_upsert_latest_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relational table after upserting each sensor's last-arriving temperature."""
    latest = latest_per_sensor(inputs.readings_with_copies(spark, data_dir))
    return relational.upserted_table(inputs.sensor_temp(spark, data_dir), latest)


def feed_start_ms(spark: SparkSession, data_dir: str) -> int:
    """The earliest arrival of the topic in epoch milliseconds: the generator's default start."""
    row = inputs.feed(spark, data_dir).agg(F.min(F.unix_millis("broker_ts")).alias("s")).first()
    return int(row["s"]) if row and row["s"] is not None else 0


def feed_tick_count(spark: SparkSession, data_dir: str, n_sensors: int) -> int:
    """Ticks so that the generated table is as large as the topic (at least one tick)."""
    n = inputs.feed(spark, data_dir).count()
    return max(1, n // max(1, n_sensors))


def random_walk_readings(
    spark: SparkSession,
    data_dir: str,
    n_sensors: int = 10,
    n_ticks: int | None = None,
    seed: int = 42,
    start_ms: int | None = None,
) -> DataFrame:
    """Seeded random-walk readings, one per sensor and tick, sized like the topic by default."""
    if start_ms is None:
        start_ms = feed_start_ms(spark, data_dir)
    if n_ticks is None:
        n_ticks = feed_tick_count(spark, data_dir, n_sensors)
    return generator.random_walk(spark, n_sensors, n_ticks, seed, start_ms)


def generator_jdbc_upsert(
    spark: SparkSession,
    data_dir: str,
    n_sensors: int = 10,
    n_ticks: int | None = None,
    seed: int = 42,
    start_ms: int | None = None,
) -> DataFrame:
    """The relational table after upserting each generated sensor's last value, which ``start_ms`` does not change."""
    if n_ticks is None:
        n_ticks = feed_tick_count(spark, data_dir, n_sensors)
    last = generator.last_temperatures(spark, n_sensors, n_ticks, seed)
    return relational.upserted_table(inputs.sensor_temp(spark, data_dir), last)


def sensor_temp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the relational table holds each sensor's latest temperature."""
    latest = latest_per_sensor(inputs.readings_with_copies(spark, data_dir))
    return relational.audit_table(inputs.sensor_temp(spark, data_dir), latest)
