"""Shapes of the physical plans that keep the jobs fast at scale."""

import contextlib
import io
import re

from keyflow.plans import keyed, text, windows


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_prefix_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(text.sensor_prefix_filter(spark, small_dir))
    assert "StringStartsWith(line,sensor_1)" in plan
    assert "Exchange" not in plan


def test_word_count_aggregates_before_the_shuffle(spark, small_dir):
    plan = _plan(text.word_count_batch(spark, small_dir))
    assert "partial_count" in plan
    assert plan.count("Exchange") == 1


def test_window_minimum_has_no_unkeyed_window_over_readings(spark, small_dir):
    plan = _plan(windows.window_min_reading(spark, small_dir))
    # The only single-partition exchange feeds the carry over chunk blocks, a table of one row per block.
    assert plan.count("SinglePartition") == 1
    assert "_bcarry_" in plan


def test_ordered_scans_read_parsed_readings(spark, small_dir):
    assert "RLIKE" not in _plan(keyed.rolling_max_by_record(spark, small_dir))
    assert "RLIKE" not in _plan(windows.window_min_reading(spark, small_dir))
