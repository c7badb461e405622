"""A 24-line sample sensor file, with the results each job must give on it."""

import pytest
from pyspark.sql import functions as F

from keyflow.operators import count_windows, lateness, parsing, rolling, sessions, time_windows
from keyflow.operators.scan import parts_for

from tests.feeds import SENSOR_FILE, readings_feed


@pytest.fixture(scope="module")
def readings(spark):
    return parsing.feed_readings(readings_feed(spark, SENSOR_FILE)).cache()


def _by_offset(df, col):
    return {r["kafka_offset"]: r[col] for r in df.collect()}


def test_three_rolling_maxima_differ_in_timestamp(readings):
    by_record = {r["kafka_offset"]: (r["max_ts"], r["max_temperature"]) for r in rolling.max_record_so_far(readings).collect()}
    first = {r["kafka_offset"]: (r["first_ts"], r["max_temperature"]) for r in rolling.max_with_first_fields(readings).collect()}
    reduced = {r["kafka_offset"]: (r["ts"], r["max_temperature"]) for r in rolling.reduce_max(readings).collect()}
    assert len(by_record) == len(first) == len(reduced) == 24
    assert by_record[24] == (1547717212, 37.1)
    assert first[24] == (1547717201, 37.1)
    assert reduced[24] == (1547718272, 37.1)
    assert by_record[4] == (1547717201, 38.4)


def test_latest_reading_per_sensor(readings):
    latest = {r["id"]: r["temperature"] for r in rolling.latest_per_sensor(readings).collect()}
    assert latest == {"snesor_1": 34.21, "snesor_6": 15.4, "snesor_7": 6.7, "snesor_10": 38.4}


def test_count_windows(readings):
    ranked = rolling.arrival_rank(readings)
    sliding = sorted((r["n"], round(r["mean_temperature"], 6)) for r in count_windows.sliding_count_mean(ranked).collect())
    assert [m for _, m in sliding] == [13.2, 17.175, 12.516667, 9.6875, 11.39, 15.69, 18.3, 24.5, 31.1, 34.1]
    assert [n for n, _ in sliding] == [2, 4, 6, 8, 10, 12, 14, 16, 18, 20]
    tumbling = sorted((r["block"], round(r["mean_temperature"], 6)) for r in count_windows.tumbling_count_mean(ranked).collect())
    assert tumbling == [(1, 14.78), (2, 8.0), (3, 34.4), (4, 33.8)]


@pytest.mark.parametrize("bucket_seconds", [300, 7, 100000])
def test_sessions_with_a_60_second_gap(readings, bucket_seconds):
    rows = sessions.session_stats(readings, 60, bucket_seconds).select(
        "id", F.unix_seconds("session_start").alias("s"), F.unix_seconds("session_end").alias("e"), "count"
    )
    got = sorted(tuple(r) for r in rows.collect())
    assert got == sorted(
        [
            ("snesor_1", 1547717201, 1547717275, 6),
            ("snesor_1", 1547717315, 1547717380, 3),
            ("snesor_1", 1547718199, 1547718332, 12),
            ("snesor_6", 1547717201, 1547717261, 1),
            ("snesor_7", 1547717201, 1547717261, 1),
            ("snesor_10", 1547717201, 1547717261, 1),
        ]
    )


def test_session_boundary_is_inclusive(spark):
    r = parsing.feed_readings(readings_feed(spark, [("a", 0, 1.0), ("a", 60, 2.0), ("a", 121, 3.0)]))
    got = sorted(
        (r["s"], r["e"], r["count"])
        for r in sessions.session_stats(r, 60, 50)
        .select(F.unix_seconds("session_start").alias("s"), F.unix_seconds("session_end").alias("e"), "count")
        .collect()
    )
    assert got == [(0, 120, 2), (121, 181, 1)]


def test_buckets_are_dealt_to_as_many_partitions_as_the_readings_need(spark, readings):
    at_once = spark.sparkContext.defaultParallelism
    assert [parts_for(spark.range(n), 100) for n in (0, 99, 10000)] == [at_once, at_once, 101]
    parts = sessions.session_parts(readings, 60, 50, n_parts=7)
    assert parts.rdd.getNumPartitions() == 7
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, sessions.session_parts(readings, 60, 50).collect()))


WINDOW_MIN_SEQ = {
    ("snesor_1", 1547717190): 1,
    ("snesor_6", 1547717190): 2,
    ("snesor_7", 1547717190): 3,
    ("snesor_10", 1547717190): 4,
    ("snesor_1", 1547717205): 9,
    ("snesor_1", 1547717310): 10,
    ("snesor_1", 1547718195): 22,
    ("snesor_1", 1547718210): 15,
    ("snesor_1", 1547718270): 24,
}


def test_window_minimum_with_lateness(spark):
    late = SENSOR_FILE + [("snesor_1", 1547718203, 30.0)]
    readings = parsing.feed_readings(readings_feed(spark, late))
    classified = lateness.classify(readings, chunk_seconds=3)
    got = {
        (r["id"], r["s"]): r["kafka_offset"]
        for r in lateness.window_minimum(classified).select("id", F.unix_seconds("window_start").alias("s"), "kafka_offset").collect()
    }
    assert got == WINDOW_MIN_SEQ
    late_rows = [r["kafka_offset"] for r in lateness.late_side_output(classified).collect()]
    assert late_rows == [25]


def test_firing_log(readings):
    log = lateness.firing_log(lateness.classify(readings, chunk_seconds=3))
    rows = sorted(
        (r["id"], r["s"], r["kind"], r["trigger_offset"], r["min_ts"])
        for r in log.select("id", F.unix_seconds("window_start").alias("s"), "kind", "trigger_offset", "min_ts").collect()
    )
    fired = {(i, s): t for i, s, k, t, _ in rows if k != "late"}
    assert fired == {
        ("snesor_1", 1547717190): 6,
        ("snesor_6", 1547717190): 6,
        ("snesor_7", 1547717190): 6,
        ("snesor_10", 1547717190): 6,
        ("snesor_1", 1547717205): 10,
        ("snesor_1", 1547717310): 13,
        ("snesor_1", 1547718195): 18,
        ("snesor_1", 1547718210): 23,
        ("snesor_1", 1547718270): None,
    }
    late = sorted((t, m) for i, s, k, t, m in rows if k == "late")
    assert late == [(20, 1547718209), (21, 1547718209), (22, 1547718202)]
    assert len(rows) == 12


def test_lateness_boundaries(spark):
    times = [1, 16, 2, 17, 3, 76, 4, 77, 5]
    readings = parsing.feed_readings(readings_feed(spark, [("a", t, 1.0) for t in times]))
    classes = {r["kafka_offset"]: r["class"] for r in lateness.classify(readings, chunk_seconds=2).collect()}
    assert classes[3] == "on_time"
    assert classes[5] == "late_update" and classes[7] == "late_update"
    assert classes[9] == "too_late"


def test_threshold_routing(readings, spark):
    from keyflow.operators import routing

    split = routing.split_outputs(readings)
    high = sorted(r["kafka_offset"] for r in split.where(F.col("output") == "high").collect())
    assert high == [4, 6] + list(range(13, 25))
    assert split.where(F.col("output") == "all").count() == 24
    edge = parsing.feed_readings(readings_feed(spark, [("a", 1, 30.0), ("a", 2, float("nan")), ("a", 3, float("inf"))]))
    tags = {r["kafka_offset"]: r["output"] for r in routing.split_outputs(edge).where(F.col("output") != "all").collect()}
    assert tags == {1: "low", 2: "low", 3: "high"}
    status = {r["kafka_offset"]: (r["temperature"], r["status"]) for r in routing.connect_status(edge).collect()}
    assert status[3] == (float("inf"), "high temp warning")
    assert status[1] == (None, "normal")


def test_event_windows(readings):
    counts = {
        (r["id"], r["s"]): r["count"]
        for r in time_windows.window_counts(readings, 15).select("id", F.unix_seconds("window_start").alias("s"), "count").collect()
    }
    assert counts[("snesor_1", 1547718195)] == 6
    assert sum(counts.values()) == 24
