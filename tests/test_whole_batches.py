"""Batches that fail, repeat or stop midway leave the rows of a plain delivery."""

import os

import pytest
from pyspark.sql import functions as F

from keyflow.plans.streams import readings_atomic_sink
from keyflow.sinks.atomic import SINK, StagedFile, Target, WholeBatches, deliver, delivered
from tests.feeds import feed_of

SCHEMA = "n bigint"


def found(spark, path):
    return sorted((r["n"], r["batch"]) for r in delivered(spark, path, SCHEMA).collect())


def test_a_failed_batch_is_invisible_and_a_repeated_one_ignored(spark, tmp_path):
    path = str(tmp_path / "target")
    numbers = spark.range(0, 1000, 1, 4).select(F.col("id").alias("n"))
    deliver(numbers.where("n < 10"), path, 0)
    # The last of four tasks fails after the others have written.
    broken = F.when(F.col("n") == 990, F.raise_error(F.lit("made to fail")).cast("bigint")).otherwise(F.col("n"))
    with pytest.raises(Exception, match="made to fail"):
        deliver(numbers.select(broken.alias("n")), path, 1)
    assert found(spark, path) == [(n, 0) for n in range(10)]
    deliver(numbers, path, 1)
    deliver(numbers, path, 1)
    assert found(spark, path) == sorted([(n, 0) for n in range(10)] + [(n, 1) for n in range(1000)])


def test_a_task_that_fails_after_some_rows_is_tried_again(spark, tmp_path):
    target = Target(str(tmp_path / "target"))
    batches = spark.range(10).select(F.col("id").alias("n")).toArrow().to_batches(max_chunksize=2)

    def stops():
        yield from batches[:2]
        raise OSError("made to fail")

    with pytest.raises(OSError, match="made to fail"):
        target.stage(stops())
    assert os.listdir(tmp_path / "target" / "_staged") == []
    target.publish([target.stage(iter(batches)), StagedFile(None), None], 7)
    assert found(spark, target.path) == [(n, 7) for n in range(10)]


def test_batches_without_rows(spark, tmp_path):
    path = str(tmp_path / "target")
    deliver(spark.createDataFrame([], SCHEMA), path, 0)
    assert found(spark, path) == []


def test_a_stream_numbers_its_own_batches(spark, tmp_path):
    source, path = str(tmp_path / "in"), str(tmp_path / "target")
    spark.dataSource.register(WholeBatches)
    for batch in range(2):
        spark.range(batch * 5, batch * 5 + 5).select(F.col("id").alias("n")).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMA).parquet(source)
        query = stream.writeStream.format(SINK).option("checkpointLocation", str(tmp_path / "progress"))
        query.trigger(availableNow=True).start(path).awaitTermination()
    assert found(spark, path) == [(n, n // 5) for n in range(10)]


def test_a_restarted_job_brings_every_reading_once(spark, tmp_path):
    data, base = str(tmp_path / "data"), str(tmp_path / "job")
    feed = feed_of(spark, ["a,1,1.5", "bad", "a,1,1.5", "b,2,NaN"])
    feed.where("kafka_offset <= 2").write.parquet(f"{data}/sensor_feed.parquet")
    assert readings_atomic_sink(spark, data, base).count() == 1
    feed.write.parquet(f"{data}/sensor_feed_later.parquet")  # the first two messages come again
    rows = readings_atomic_sink(spark, data, base).orderBy("kafka_offset").collect()
    assert [(r["kafka_offset"], r["id"], r["batch"]) for r in rows] == [(1, "a", 0), (3, "a", 1), (4, "b", 1)]
