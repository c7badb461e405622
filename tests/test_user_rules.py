"""Rules in Python, balanced parts and merged percentiles, against plain loops."""

import math
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.operators import balance, lateness, rolling
from keyflow.operators.time_windows import Aggregate
from keyflow.plans import keyed
from keyflow.session import materialize
from tests.feeds import readings_feed


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    rng = random.Random(3)
    values = [20.0, 20.5, 21.0, 21.5, 20.75, -3.0, 35.5, math.inf, -math.inf, math.nan]
    rows = [(f"s{min(rng.randrange(30), rng.randrange(30))}", 1000 + k - rng.choice([0, 0, 5]), rng.choice(values)) for k in range(3000)]
    folder = str(tmp_path_factory.mktemp("rules"))
    readings_feed(spark, rows).write.parquet(f"{folder}/sensor_feed.parquet")
    return folder


@given(st.dictionaries(st.integers(1, 50), st.integers(1, 40)), st.integers(1, 7))
def test_parts_are_as_equal_as_the_items_allow(weights, n_parts):
    loads, smallest, dealt = [0] * n_parts, {}, Counter()
    ranks = defaultdict(list)
    for weight, first, end, part in balance.deal(weights, n_parts):
        loads[part] += weight * (end - first)
        smallest[part] = min(weight, smallest.get(part, weight))
        dealt[weight] += end - first
        ranks[weight] += range(first, end)
    assert dealt == Counter(weights) and all(sorted(r) == list(range(weights[w])) for w, r in ranks.items())
    assert all(loads[part] - least <= min(loads) for part, least in smallest.items())


def test_runs_of_high_readings(spark, tmp_path):
    readings_feed(spark, [("a", k, t) for k, t in enumerate([31.0, 35.0, 30.0, 32.0])]).write.parquet(str(tmp_path / "sensor_feed.parquet"))
    rows = keyed.rolling_user_fold(spark, str(tmp_path)).orderBy("kafka_offset").collect()
    assert [r["high_run"] for r in rows] == [1, 2, 0, 1]


@pytest.mark.parametrize("lengths", [{"a": 21, "b": 16, "c": 3}, {}])
def test_folds_in_blocks_keep_the_order_and_store_readings_once(spark, tmp_path, monkeypatch, lengths):
    readings = random.Random(4).sample([i for i, n in lengths.items() for _ in range(n)], sum(lengths.values()))
    readings_feed(spark, [(i, k, 1.0) for k, i in enumerate(readings)]).write.parquet(str(tmp_path / "sensor_feed.parquet"))
    stored = []
    monkeypatch.setattr(rolling, "FOLD_BLOCK", 4)
    monkeypatch.setattr(rolling, "materialize", lambda df: stored.append(materialize(df)) or stored[-1])
    listed = Aggregate(F.lit(""), lambda a, r: F.concat(a, r["ts"].cast("string"), F.lit(" ")), lambda a, b: F.concat(a, b), lambda a: a)
    found = {r["kafka_offset"]: r["so_far"] for r in keyed.rolling_user_fold(spark, str(tmp_path), listed, "so_far").collect()}
    assert found == {k + 1: "".join(f"{j} " for j in range(k + 1) if readings[j] == i) for k, i in enumerate(readings)}
    assert [df.count() for df in stored] == ([40, 5 + 4, 1 + 1] if lengths else [0])


def test_windows_of_times_far_from_1970(spark):
    times = [9_007_199_254_740_993 + 14_999 * k for k in range(50)] + [-9_007_199_254_740_993]
    found = spark.createDataFrame([(t,) for t in times], "e long").select("e", lateness.window_start_ms(lateness.F.col("e"), 15_000).alias("start"))
    assert all(r["start"] == r["e"] // 15_000 * 15_000 for r in found.collect())
