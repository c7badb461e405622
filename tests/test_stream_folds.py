"""Streams of several micro-batches, with a partition that lags, against plain loops over all readings in arrival order."""

import datetime as dt
import math
import random

import pytest

from keyflow.plans import streams, windows
from keyflow.sources.tables import table_stream
from keyflow.streaming import carried
from keyflow.streaming import messages as messages_module
from tests.feeds import BASE, FEED_SCHEMA, java_text
from tests.test_time_limits import _add_file


@pytest.fixture(scope="module")
def messages():
    """``(partition, offset, seconds, sensor, temperature)`` in arrival order."""
    rng = random.Random(5)
    temperatures = [1.5, 2.25, 2.25, -3.0, 40.0, 41.0, math.inf, math.nan]
    weights = [9, 9, 9, 9, 2, 1, 0.2, 0.2]
    return [
        (k % 3, k // 3, k // 2, rng.choice("aab"), rng.choices(temperatures, weights)[0]) for k in range(240)
    ]


@pytest.fixture(scope="module")
def late_messages(messages):
    """The same messages, some of them with event times 40 to 200 s behind their arrival."""
    rng = random.Random(6)
    return [(*m, rng.choice([0, 0, 0, 0, 1, 40, 70, 200])) for m in messages]


def _run_in_parts(spark, tmp_path, messages, job):
    """The job's result after each of three files; partition 2 lags, and the last file repeats a message."""
    first = [m for m in messages if m[2] < (20 if m[0] == 2 else 60)]
    second = [m for m in messages if m not in first and m[2] < (70 if m[0] == 2 else 80)]
    third = [m for m in messages if m not in first and m not in second] + first[:1]
    data, base, results = str(tmp_path / "data"), str(tmp_path / "job"), []
    for k, part in enumerate([first, second, third]):
        rows = [
            (p, o, BASE + dt.timedelta(seconds=s), None, f"{i},{1000 + 3 * s + p - sum(behind)},{java_text(t)}")
            for p, o, s, i, t, *behind in part
        ]
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{data}/part{k}")
        _add_file(tmp_path, data, f"part{k}", "sensor_feed.parquet" if k == 0 else f"sensor_feed-{k}.parquet")
        results.append(job(spark, data, base=base).collect())
    return [first, sorted(first + second, key=lambda m: (m[2], m[0], m[1])), messages], results


def _hotter(new, old):
    return old is None or not math.isnan(old) and (math.isnan(new) or new > old)


def test_rolling_maximum_follows_arrival_order(spark, tmp_path, messages):
    parts, results = _run_in_parts(spark, tmp_path, messages, streams.rolling_max_stream)
    for part, result in zip(parts, results):
        best, expected = {}, {}
        for p, o, s, sensor, t in sorted(part, key=lambda m: (m[2], m[0], m[1])):
            if _hotter(t, best.get(sensor, (None, None))[1]):
                best[sensor] = (1000 + 3 * s + p, t)
            expected[p, o] = (sensor, best[sensor][0], java_text(best[sensor][1]))
        assert len(result) == len(part)
        assert {(r[0], r[1]): (r[2], r[3], java_text(r[4])) for r in result} == expected


def test_count_windows_follow_arrival_order(spark, tmp_path, messages):
    parts, results = _run_in_parts(spark, tmp_path, messages, streams.count_window_mean_stream)
    for part, result in zip(parts, results):
        seen, expected = {}, {}
        for _, _, _, sensor, t in sorted(part, key=lambda m: (m[2], m[0], m[1])):
            seen.setdefault(sensor, []).append(t)
            if len(seen[sensor]) % 2 == 0:
                last, total = seen[sensor][-10:], 0.0
                for value in last:
                    total += value
                expected[sensor, len(seen[sensor])] = (len(last), java_text(total / len(last)))
        assert len(result) == len(expected)
        assert {(r[0], r[1]): (r[2], java_text(r[3])) for r in result} == expected


@pytest.mark.parametrize("valid", [True, False])
def test_the_last_step_reads_only_what_is_held(spark, tmp_path, messages, valid):
    """Invalid payloads are made up for the test: a topic without any reading holds none."""
    rows = [(p, o, BASE + dt.timedelta(seconds=s), None, f"{i},{s},{java_text(t)}" if valid else i) for p, o, s, i, t in messages]
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(str(tmp_path / "sensor_feed.parquet"))
    steps = []

    def step(readings, carried_on):
        steps.append(readings)
        return readings, carried_on

    results = carried.drain_readings(table_stream(spark, str(tmp_path), "sensor_feed"), step, "id string", str(tmp_path / "job"))
    newest = min(max(s for p, _, s, *_ in messages if p == partition) for partition in range(3))
    held = sum(s >= newest for _, _, s, *_ in messages) if valid else 0
    assert results.count() == (len(messages) if valid else 0)
    assert steps[-1].count() == spark.read.schema("id string").parquet(*steps[-1].inputFiles()).count() == held


def test_upserts_keep_the_last_arrival(spark, tmp_path, messages):
    (tmp_path / "data").mkdir()
    spark.createDataFrame([("a", 0.5), ("c", None)], "id string, temp double").coalesce(1).write.parquet(
        str(tmp_path / "data" / "temp")
    )
    _add_file(tmp_path, "", "temp", "sensor_temp.parquet")
    parts, results = _run_in_parts(spark, tmp_path, messages, streams.latest_temp_upsert_stream)
    for part, result in zip(parts, results):
        expected = {"c": None}
        for _, _, _, sensor, t in sorted(part, key=lambda m: (m[2], m[0], m[1])):
            expected[sensor] = java_text(t)
        assert len(result) == 3
        assert {r["id"]: r["temp"] if r["temp"] is None else java_text(r["temp"]) for r in result} == expected


def test_running_word_counts_continue_after_a_restart(spark, tmp_path):
    data, base = str(tmp_path / "data"), str(tmp_path / "job")
    for k, name in enumerate(["prose_lines.parquet", "prose_lines-2.parquet"]):
        lines = [(f"{k}.txt", 1, "so it is so"), (f"{k}.txt", 2, "so")]
        spark.createDataFrame(lines, "file_path string, line_no long, line string").coalesce(1).write.parquet(f"{data}/p{k}")
        _add_file(tmp_path, data, f"p{k}", name)
        counts = streams.word_running_count_stream(spark, data, base=base).where("word = 'so'")
        ordered = counts.orderBy("file_path", "line_no", "token_pos")
        assert [r["count"] for r in ordered.collect()] == list(range(1, 3 * k + 4))


def test_window_minima_and_late_readings_equal_the_batch_jobs(spark, tmp_path, late_messages):
    _, results = _run_in_parts(spark, tmp_path, late_messages, streams.window_min_stream_late_output)
    data = str(tmp_path / "batch")
    feed = [spark.read.parquet(str(p)) for p in (tmp_path / "data").glob("sensor_feed*.parquet")]
    feed[0].unionAll(feed[1]).unionAll(feed[2]).write.parquet(f"{data}/sensor_feed.parquet")

    def key(r):
        return r["id"], r["window_start"], r["kafka_partition"], r["kafka_offset"]

    late = {(r["kafka_partition"], r["kafka_offset"]) for r in windows.late_readings_side_output(spark, data).collect()}
    found = [(r["kafka_partition"], r["kafka_offset"]) for r in results[-1] if r["output"] == "late"]
    assert late and sorted(late) == sorted(found)
    minima = {key(r) for r in windows.window_min_reading(spark, data).collect()}
    updates = {key(r) for r in results[-1] if r["output"] == "update"}
    assert minima <= updates
    assert {k[:2] for k in minima} == {k[:2] for k in updates}


@pytest.mark.parametrize("delay_seconds", [0, 30])
def test_each_late_reading_updates_its_window(spark, tmp_path, late_messages, delay_seconds):
    """The stream is cut into three, and one partition lags; the log is that of the whole feed."""
    shifted = [(p, o, s + delay_seconds * (o % 2), *rest) for p, o, s, *rest in late_messages]
    _, results = _run_in_parts(spark, tmp_path, shifted, streams.window_firing_stream)
    feed = [spark.read.parquet(str(p)) for p in (tmp_path / "data").glob("sensor_feed*.parquet")]
    feed[0].unionAll(feed[1]).unionAll(feed[2]).write.parquet(str(tmp_path / "batch/sensor_feed.parquet"))
    expected = [str(tuple(r)) for r in windows.window_firing_log(spark, str(tmp_path / "batch")).collect()]
    assert sum("'late'" in r for r in expected) > 10
    assert sorted(str(tuple(r)) for r in results[-1]) == sorted(expected)


def test_a_silent_partition_holds_up_the_others_only_for_a_time(spark, tmp_path):
    held = {}
    for idle in (None, 60):
        root = tmp_path / f"idle{idle}"
        data, base = str(root / "data"), str(root / "job")
        for k in range(3):  # partition 1 speaks in the first batch only
            rows = [(0, 100 * k + n, BASE + dt.timedelta(seconds=100 * k + n), None, f"a,{100 * k + n},1.0") for n in range(100)]
            rows += [(1, 0, BASE, None, "b,5,1.0")] if k == 0 else []
            spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{data}/part{k}")
            _add_file(root, data, f"part{k}", f"sensor_feed{k or ''}.parquet")
            feed = streams._feed_stream(spark, data)
            found = carried.drain_readings(feed, carried.hottest_step, carried.HOTTEST, base, idle_seconds=idle)
            assert found.count() == 100 * (k + 1) + 1
        held[idle] = spark.read.parquet(f"{base}/arrived/batch=2").count()
    assert held == {None: 301, 60: 101}


def test_offsets_are_remembered_as_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(messages_module, "BLOCK", 16)
    data, base = str(tmp_path / "data"), str(tmp_path / "job")
    parts = [[*range(0, 10), *range(12, 40), 3], [5, 11, 50, 10, 50], [60, 0]]
    handed = []
    for k, offsets in enumerate(parts):
        rows = [(0, o, BASE + dt.timedelta(seconds=o), None, None) for o in offsets]
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{data}/part{k}")
        _add_file(tmp_path, data, f"part{k}", f"sensor_feed{k or ''}.parquet")
        feed = streams._feed_stream(spark, data)
        ranges = messages_module.drain_messages(feed, lambda b, _: handed.extend(r["kafka_offset"] for r in b.collect()), base)
    assert sorted(handed) == sorted({o for part in parts for o in part})
    assert ranges.count() == 5  # 0-15, 16-31, 32-39, 50, 60
    found = [(r["first_offset"], r["last_offset"], r["redelivered"], r["missing_before"]) for r in messages_module.with_gaps(ranges).collect()]
    assert sorted(found, key=lambda r: r[0]) == [(0, 39, 3, None), (50, 50, 1, 10), (60, 60, 0, 9)]


def test_sessions_and_late_readings_add_up(spark, tmp_path, late_messages):
    # a made-up last reading, on a sensor and partition of its own, far enough ahead to close all sessions
    closing = [(p, 900 + k, 500 + k, "end", 1.0, -9000 * k) for k in range(2) for p in range(3)]
    _, results = _run_in_parts(spark, tmp_path, late_messages + closing, streams.session_window_stream)
    rows = [r for r in results[-1] if r["id"] != "end"]
    assert sum(r["count"] for r in rows) == len(late_messages)
    sessions = [r for r in rows if r["output"] == "session"]
    assert {r["id"] for r in sessions} == {"a", "b"}
    assert all((r["session_end"] - r["session_start"]).total_seconds() >= 60 for r in rows)


def test_word_totals_come_once_per_micro_batch(spark, tmp_path):
    data, base = str(tmp_path / "data"), str(tmp_path / "job")
    for k, lines in enumerate([["so it is  so", ""], ["it was", "   "]]):
        rows = [(f"{k}.txt", n, line) for n, line in enumerate(lines)]
        spark.createDataFrame(rows, "file_path string, line_no long, line string").coalesce(1).write.parquet(f"{data}/p{k}")
        _add_file(tmp_path, data, f"p{k}", f"prose_lines{k or ''}.parquet")
        for _ in range(2):  # a run without new lines adds nothing
            totals = streams.rolling_sum_per_word_stream(spark, data, base=base).collect()
    assert sorted(map(tuple, totals)) == [(0, "", 2), (0, "is", 1), (0, "it", 1), (0, "so", 2), (1, "it", 2), (1, "was", 1)]


def test_count_windows_rank_a_batch_once(spark):
    """Both results read stored ranks. The readings are made up for the test."""
    rows = spark.range(25).selectExpr(
        "0 AS kafka_partition", "id AS kafka_offset", "timestamp_seconds(id) AS broker_ts", "'a' AS id", "id AS ts", "double(id) AS temperature"
    )
    results, last = carried.count_window_step(10, 2)(rows, spark.createDataFrame([], carried.LAST_READINGS))
    assert sorted(r["n"] for r in last.collect()) == list(range(16, 26))
    assert sorted((r["n"], r["mean_temperature"]) for r in results.collect())[-1] == (24, 18.5)
    assert not any("broker_ts" in df._jdf.queryExecution().optimizedPlan().toString() for df in (results, last))
