"""Reports on sensors and gateways, and one clean history of all readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.order import epoch_day
from keyflow.operators import episodes, lateness, parsing
from keyflow.operators.scan import chunk_seconds_for
from keyflow.plans import inputs
from keyflow.session import job_folder, stored
from keyflow.sinks.text import write_table


def gateway_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival date and forwarding gateway (the message key): how much came, came again, was bad or too late.

    Counts are first summed per sensor, so a gateway that forwards most
    messages of a day is spread over its sensors.
    """
    copies = inputs.feed(spark, data_dir).groupBy("kafka_partition", "kafka_offset", "broker_ts", "msg_key", "payload")
    messages = copies.agg((F.count(F.lit(1)) - 1).alias("redelivered"))
    parsed = stored(parsing.parse_feed(messages, ["msg_key", "redelivered"]), "messages")
    valid = parsed.where("reason IS NULL")
    classified = lateness.classify(valid, chunk_seconds=chunk_seconds_for(valid, "broker_ts"))
    columns = [epoch_day(F.unix_seconds("broker_ts")).alias("arrival_date"), "msg_key", "id", "redelivered"]
    too_late = (F.col("class") == lateness.TOO_LATE).cast("int").alias("too_late")
    judged = classified.select(*columns, F.lit(0).alias("rejected"), too_late).unionByName(
        parsed.where("reason IS NOT NULL").select(*columns, F.lit(1).alias("rejected"), F.lit(0).alias("too_late"))
    )
    totals = ["redelivered", "rejected", "too_late"]
    per_sensor = judged.groupBy("arrival_date", "msg_key", "id").agg(
        F.count(F.lit(1)).alias("messages"), *[F.sum(c).alias(c) for c in totals]
    )
    return per_sensor.groupBy("arrival_date", "msg_key").agg(
        *[F.sum(c).alias(c) for c in ["messages", *totals]], F.count("id").alias("sensors")
    )


def high_temp_episodes(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """Unbroken runs of a sensor's readings above ``threshold``, with start, end and peak."""
    readings, chunk = inputs.ordered_readings(spark, data_dir)
    return episodes.high_episodes(readings, threshold, chunk)


def reading_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One temperature per sensor and second from the topic and the landed files, written as a table.

    The reading that arrived last counts: by broker time for a message, by the
    file's time for a landed line. At equal times a message beats a line. The
    table goes to ``out``, by default a fresh folder, by UTC date of the reading.
    """
    nothing = {"kafka_partition": "int", "kafka_offset": "bigint", "file_path": "string", "line_no": "bigint"}
    lines = parsing.line_readings(inputs.landing(spark, data_dir), ["file_mtime"]).withColumnRenamed("file_mtime", "arrival")
    messages = inputs.readings(spark, data_dir).withColumnRenamed("broker_ts", "arrival")

    def arrived(readings: DataFrame, from_topic: bool) -> DataFrame:
        place = [F.col(c) if c in readings.columns else F.lit(None).cast(t).alias(c) for c, t in nothing.items()]
        last = F.struct(F.unix_micros("arrival").alias("arrival"), F.lit(from_topic).alias("from_topic"), *place, "temperature")
        return readings.select("id", "ts", last.alias("last"))

    last = arrived(messages, True).unionByName(arrived(lines, False)).groupBy("id", "ts").agg(
        F.max("last").alias("last"), F.count(F.lit(1)).alias("readings")
    )
    origin = F.when(F.col("last.from_topic"), F.concat_ws(":", "last.kafka_partition", "last.kafka_offset")).otherwise(
        F.concat_ws(":", "last.file_path", "last.line_no")
    )
    history = last.select("id", "ts", "last.temperature", origin.alias("origin"), "readings")
    out = out or job_folder(spark, "reading_history")
    write_table(parsing.with_event_date(history), out, ["event_date"])
    return spark.read.schema(history.schema).parquet(out).drop("event_date")
