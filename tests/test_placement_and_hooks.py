import math

from pyspark.sql import functions as F

from keyflow.operators import hooks, parsing, partitioning
from keyflow.sources.generator import random_walk

from tests.feeds import SENSOR_FILE, readings_feed


def test_even_spread_keeps_rows_and_balances(spark):
    df = spark.range(0, 20000).withColumn("id", F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")))
    spread = partitioning.spread_evenly(df, 8)
    sizes = [r["count"] for r in partitioning.partition_sizes(spread).collect()]
    assert len(sizes) == 8 and sum(sizes) == 20000
    assert max(sizes) <= 1.1 * 2500 and min(sizes) >= 0.9 * 2500
    hot_parts = spread.where(F.col("id") == "hot").select(F.spark_partition_id()).distinct().count()
    assert hot_parts == 8


def test_partition_by_sensor_keeps_a_sensor_together(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).cast("string").alias("id"), F.col("id").alias("v"))
    placed = partitioning.partition_by_sensor(df, 5)
    check = placed.select("id", "part", F.spark_partition_id().alias("p"))
    assert check.groupBy("id").agg(F.countDistinct("part").alias("n")).where("n > 1").count() == 0
    assert check.groupBy("part").agg(F.countDistinct("p").alias("n")).where("n > 1").count() == 0
    assert placed.where((F.col("part") < 0) | (F.col("part") >= 5)).count() == 0
    assert check.select("p").distinct().count() == 5
    assert partitioning.single_partition(df).rdd.getNumPartitions() == 1


def test_readings_are_placed_in_nearly_equal_partitions(spark, small_dir):
    from keyflow.plans.keyed import readings_partition_by_sensor

    placed = readings_partition_by_sensor(spark, small_dir, n=6).withColumn("p", F.spark_partition_id())
    sizes = [r["count"] for r in placed.groupBy("part", "p").count().collect()]
    busiest = placed.groupBy("id").count().agg(F.max("count")).first()[0]
    assert placed.groupBy("id").agg(F.countDistinct("part").alias("n")).where("n > 1").isEmpty()
    assert len(sizes) == 6 and max(sizes) <= max(busiest, 1.01 * sum(sizes) / 6)


def test_random_walk_laws(spark):
    walk = random_walk(spark, n_sensors=5, n_ticks=4000, seed=11, start_ms=1000, block_ticks=300)
    assert walk.count() == 20000
    assert walk.select("id", "timestamp").distinct().count() == 20000
    again = random_walk(spark, n_sensors=5, n_ticks=4000, seed=11, start_ms=1000, block_ticks=1000, num_partitions=3)
    a = {(r["id"], r["timestamp"]): r["temperature"] for r in walk.collect()}
    b = {(r["id"], r["timestamp"]): r["temperature"] for r in again.collect()}
    assert a.keys() == b.keys() and all(math.isclose(a[k], b[k], abs_tol=1e-9) for k in a)
    ordered = sorted(a.items())
    diffs = [ordered[i + 1][1] - ordered[i][1] for i in range(len(ordered) - 1) if ordered[i][0][0] == ordered[i + 1][0][0]]
    mean = sum(diffs) / len(diffs)
    sd = math.sqrt(sum((d - mean) ** 2 for d in diffs) / len(diffs))
    assert abs(mean) < 5 / math.sqrt(len(diffs))
    assert abs(sd - 1) < 0.05
    assert min(k[1] for k in a) == 1000


def test_upserted_generator_values_end_the_walk(spark, small_dir):
    from keyflow.plans.delivery import generator_jdbc_upsert, random_walk_readings

    walk = random_walk_readings(spark, small_dir, n_sensors=4, n_ticks=5000, seed=9)
    ends = {r["id"]: r["t"] for r in walk.groupBy("id").agg(F.max_by("temperature", "timestamp").alias("t")).collect()}
    table = generator_jdbc_upsert(spark, small_dir, n_sensors=4, n_ticks=5000, seed=9).collect()
    assert len(ends) == 4
    assert {(r["id"], r["temp"]) for r in table if r["id"] in ends} == set(ends.items())


def test_random_walk_first_values(spark):
    walk = random_walk(spark, n_sensors=2000, n_ticks=1, seed=3)
    firsts = [r["temperature"] for r in walk.collect()]
    mean = sum(firsts) / len(firsts)
    assert abs(mean - 60) < 5 * 20 / math.sqrt(2000)


def test_task_index_map_runs_setup_once_per_task(spark, tmp_path):
    readings = parsing.feed_readings(readings_feed(spark, SENSOR_FILE)).repartition(3)
    marker = str(tmp_path)

    def setup(index):
        with open(f"{marker}/setup-{index}", "a") as f:
            f.write("x")
        return index

    def teardown(resource):
        with open(f"{marker}/teardown-{resource}", "a") as f:
            f.write("x")

    out = hooks.map_with_task_context(
        readings.select("kafka_partition", "kafka_offset", "id"), hooks.tag_task_index, hooks.TASK_INDEX_SCHEMA, setup, teardown
    )
    rows = out.collect()
    assert len(rows) == 24 and {r["task_index"] for r in rows} <= {0, 1, 2}
    import os

    setups = sorted(f for f in os.listdir(marker) if f.startswith("setup"))
    for f in setups:
        assert open(os.path.join(marker, f)).read() == "x"
    assert len(setups) == len([f for f in os.listdir(marker) if f.startswith("teardown")])


def test_window_reduce_and_window_apply(spark):
    readings = parsing.feed_readings(readings_feed(spark, SENSOR_FILE))
    reduced = {
        F_row["s"]: (F_row["ts"], F_row["temperature"])
        for F_row in hooks.window_reduce(readings.where(F.col("id") == "snesor_1"), chunk_seconds=2)
        .select(F.unix_seconds("window_start").alias("s"), "ts", "temperature")
        .collect()
    }
    assert reduced[1547718195] == (1547718202, 35.2)
    assert reduced[1547717205] == (1547717215, 37.1)
    applied = {(r["id"], r["window_end_ms"]): r["count"] for r in hooks.window_apply(readings).collect()}
    assert applied[("snesor_1", 1547718210000)] == 6
    assert sum(applied.values()) == 24


def test_random_walk_stream_matches_batch(spark):
    import time

    from keyflow.sources.generator import random_walk_stream

    stream = random_walk_stream(spark, n_sensors=3, seed=5, start_ms=0)
    query = stream.writeStream.format("memory").queryName("walk_ticks").outputMode("append").start()
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.table("walk_ticks").count() < 9:
            time.sleep(1)
        query.processAllAvailable()
    finally:
        query.stop()
    got = {(r["id"], r["timestamp"]): r["temperature"] for r in spark.table("walk_ticks").collect()}
    assert len(got) >= 9
    ticks = max(ts for _, ts in got) // 1000 + 1
    batch = {(r["id"], r["timestamp"]): r["temperature"] for r in random_walk(spark, 3, ticks, 5, 0).collect()}
    for key, value in got.items():
        assert math.isclose(value, batch[key], abs_tol=1e-9)
