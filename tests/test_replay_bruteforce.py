"""The watermark jobs against a reading-by-reading replay written in plain Python."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from keyflow.operators import lateness, parsing, rolling, scan

from tests.feeds import BASE, FEED_SCHEMA, java_text

SIZE, DELAY, LATENESS = 15000, 2000, 60000


def _random_feed(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows, t = [], 1_700_000_000
    for i in range(n):
        t += rng.choice([0, 1, 1, 2, 5])
        lag = rng.choice([0, 0, 0, 1, 3, 20, 70, 200, -4])
        temp = rng.choice([20.0, 20.0, 21.5, 19.0, float("nan"), -3.0, 30.0])
        part = rng.choice([0, 1])
        arrival = BASE + dt.timedelta(seconds=i // 2)
        rows.append((part, i, arrival, None, f"s{rng.choice([1, 1, 1, 2, 3])},{t - lag},{java_text(temp)}"))
    copies = [r for r in rows if rng.random() < 0.03]
    return rows, rows + copies


def _arrival(rows):
    return sorted(rows, key=lambda r: (r[2], r[0], r[1]))


def _colder(a, b):
    """Is reading a strictly colder than b (NaN above every number)?"""
    ta, tb = a["temperature"], b["temperature"]
    if math.isnan(ta):
        return False
    if math.isnan(tb):
        return True
    return ta < tb


def _replay(rows, delay=DELAY):
    readings = []
    for part, off, arrival, _, payload in _arrival(rows):
        i, ts, temp = payload.split(",")
        readings.append({"id": i, "ts": int(ts), "temperature": float(temp), "part": part, "off": off})
    max_e, classes, windows, log = None, {}, {}, []
    for r in readings:
        e = r["ts"] * 1000
        start = e // SIZE * SIZE
        end = start + SIZE
        wm = None if max_e is None else max_e - delay
        if wm is None or wm < end - 1:
            cls = "on_time"
        elif wm < end - 1 + LATENESS:
            cls = "late_update"
        else:
            cls = "too_late"
        classes[(r["part"], r["off"])] = (cls, wm)
        key = (r["id"], start)
        if cls != "too_late":
            w = windows.setdefault(key, {"best": None, "on": False, "fired": False, "end": end})
            if w["best"] is None or _colder(r, w["best"]):
                w["best"] = r
            if cls == "on_time":
                w["on"] = True
            else:
                log.append((r["id"], start, "late", r["off"], w["best"]["ts"]))
        max_e = e if max_e is None else max(max_e, e)
        for k, w in windows.items():
            if w["on"] and not w["fired"] and w["end"] - 1 <= max_e - delay:
                w["fired"] = True
                log.append((k[0], k[1], "watermark", r["off"], w["best"]["ts"]))
    for k, w in windows.items():
        if w["on"] and not w["fired"]:
            log.append((k[0], k[1], "end", None, w["best"]["ts"]))
    minima = {k: (w["best"]["part"], w["best"]["off"]) for k, w in windows.items()}
    return readings, classes, minima, sorted(log, key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_watermark_jobs_match_replay(spark, seed):
    rows, delivered = _random_feed(seed)
    feed = spark.createDataFrame(delivered, FEED_SCHEMA)
    readings = parsing.feed_readings(feed).cache()
    _, classes, minima, log = _replay(rows)

    classified = lateness.classify(readings, chunk_seconds=7).cache()
    got_classes = {(r["kafka_partition"], r["kafka_offset"]): (r["class"], r["watermark_ms"]) for r in classified.collect()}
    assert got_classes == classes

    got_minima = {
        (r["id"], r["s"] * 1000): (r["kafka_partition"], r["kafka_offset"])
        for r in lateness.window_minimum(classified).select("id", F.unix_seconds("window_start").alias("s"), "kafka_partition", "kafka_offset").collect()
    }
    assert got_minima == minima

    got_log = sorted(
        (
            (r["id"], r["s"] * 1000, r["kind"], r["trigger_offset"], r["min_ts"])
            for r in lateness.firing_log(classified)
            .select("id", F.unix_seconds("window_start").alias("s"), "kind", "trigger_offset", "min_ts")
            .collect()
        ),
        key=str,
    )
    assert got_log == log


def test_rolling_and_rank_match_replay(spark):
    rows, delivered = _random_feed(3, 300)
    readings_df = parsing.feed_readings(spark.createDataFrame(delivered, FEED_SCHEMA)).cache()
    readings, _, _, _ = _replay(rows)
    best, count, expect_best, expect_n = {}, {}, {}, {}
    for r in readings:
        b = best.get(r["id"])
        t = r["temperature"]
        if b is None or (not math.isnan(b["temperature"]) and (math.isnan(t) or t > b["temperature"])):
            best[r["id"]] = r
        count[r["id"]] = count.get(r["id"], 0) + 1
        expect_best[(r["part"], r["off"])] = best[r["id"]]["ts"]
        expect_n[(r["part"], r["off"])] = count[r["id"]]
    got = {(r["kafka_partition"], r["kafka_offset"]): r["max_ts"] for r in rolling.max_record_so_far(readings_df, 3).collect()}
    assert got == expect_best
    ranks = {(r["kafka_partition"], r["kafka_offset"]): r["n"] for r in rolling.arrival_rank(readings_df, 3).collect()}
    assert ranks == expect_n


def test_running_aggregates_with_small_blocks_match_a_window(spark):
    rng = random.Random(7)
    data = [(rng.choice("abc"), i, rng.randint(0, 50), rng.choice([1.0, 2.5, -1.0, 9.0])) for i in range(500)]
    df = spark.createDataFrame(data, "k string, pos long, chunk long, v double")
    df = df.withColumn("chunk", F.floor(F.col("pos") / 7))
    out = scan.running_aggregates(
        df,
        ["k"],
        [F.col("pos")],
        F.col("chunk"),
        {"s": ("sum", F.col("v")), "m": ("max", F.col("v")), "c": ("count", F.lit(1)), "lo": ("min", F.col("v"))},
        inclusive=False,
        fanout=3,
    )
    got = {r["pos"]: (r["s"], r["m"], r["c"], r["lo"]) for r in out.collect()}
    acc = {}
    for k, pos, _, v in data:
        prev = acc.get(k, [])
        expect = (sum(prev) if prev else None, max(prev) if prev else None, len(prev), min(prev) if prev else None)
        assert got[pos] == expect
        acc[k] = prev + [v]


def test_running_aggregates_read_their_input_twice(spark, tmp_path):
    """Once for the rows and once for the totals of their chunks. Rows without a key or chunk have no result."""
    rows = [("a", 1, 0), ("a", 2, 5), (None, 3, 5), ("b", 4, None), ("b", 5, 9), ("a", 6, 9)]
    spark.createDataFrame(rows, "k string, pos long, chunk long").write.parquet(str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows"))
    out = scan.running_aggregates(stored, ["k"], [F.col("pos")], F.col("chunk"), {"n": ("count", F.lit(1))}, fanout=3)
    assert sorted((r["pos"], r["n"]) for r in out.collect()) == [(1, 1), (2, 2), (5, 1), (6, 3)]
    final_plan = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final_plan.count("FileScan") == 2
