"""Messages far behind the newest one, and timestamps that no calendar holds."""

import pytest
from pyspark.sql import functions as F

from keyflow.plans import reports, streams, windows
from tests.feeds import feed_of

# Made up: a sensor clock in microseconds, and the largest number that parses.
FAR = ["far,1709251201000000,1.5", "far,9223372036854775807,2.5", "far,-9223372036854775808,3.5"]


@pytest.fixture(scope="module")
def far_feed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("far"))
    near = [f"near,{1709251200 + 20 * k},3{k}.5" for k in range(6)]
    feed_of(spark, near[:3] + FAR + near[3:]).write.parquet(f"{folder}/sensor_feed.parquet")
    return folder


@pytest.mark.parametrize(
    "job",
    [
        windows.sensor_daily_stats,
        windows.lateness_class_per_reading,
        windows.window_min_reading,
        windows.window_firing_log,
        windows.session_window_stats,
        windows.ascending_watermark_window_min,
        windows.window_user_function,
        reports.high_temp_episodes,
        streams.session_window_stream,
        streams.window_min_stream_late_output,
    ],
)
def test_far_timestamps_leave_other_sensors_alone(spark, far_feed, job):
    rows = job(spark, far_feed).collect()
    assert any(r["id"] == "near" for r in rows)


def test_stream_keeps_messages_of_a_lagging_partition(spark, tmp_path):
    first = feed_of(spark, [f"a,{1709251200 + k},1.0" for k in range(3)])
    late = first.select(
        F.lit(9).cast("int").alias("kafka_partition"),
        "kafka_offset",
        (F.col("broker_ts") - F.expr("INTERVAL 5 HOURS")).alias("broker_ts"),
        "msg_key",
        "payload",
    )
    base, data = str(tmp_path / "job"), str(tmp_path / "data")
    first.coalesce(1).write.parquet(f"{data}/one")
    _add_file(tmp_path, data, "one", "sensor_feed.parquet")
    assert streams.feed_consume_raw(spark, data, base).count() == 3
    late.unionAll(first.limit(1)).coalesce(1).write.parquet(f"{data}/two")
    _add_file(tmp_path, data, "two", "sensor_feed-2.parquet")
    assert streams.feed_consume_raw(spark, data, base).count() == 6


def _add_file(tmp_path, data, folder, name):
    (part,) = (tmp_path / "data" / folder).glob("part-*.parquet")
    part.rename(tmp_path / "data" / name)
