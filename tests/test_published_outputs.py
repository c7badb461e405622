"""The jobs that publish tables and folders write what their queries compute, in the promised layout."""

import os

import pytest
from pyspark.sql import functions as F

from keyflow.plans import keyed, text, windows


def _parquet_files(folder):
    return [os.path.join(d, f) for d, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet")]


def test_routing_and_placement_outputs(spark, small_dir, tmp_path):
    split_out = str(tmp_path / "split")
    keyed.run_high_low_split(spark, small_dir, split_out)
    assert {"output=all", "output=high", "output=low"} <= set(os.listdir(split_out))
    parts_out = str(tmp_path / "parts")
    keyed.run_partition_by_sensor(spark, small_dir, parts_out, n=4)
    placed = spark.read.parquet(parts_out)
    assert placed.groupBy("id").agg(F.countDistinct("part").alias("n")).where("n > 1").count() == 0
    one_out = str(tmp_path / "one")
    keyed.run_single_partition(spark, small_dir, one_out)
    assert len(_parquet_files(one_out)) == 1


def test_text_outputs_and_late_tables(spark, small_dir, tmp_path):
    text.run_word_count(spark, small_dir, str(tmp_path / "wc"))
    counts = spark.read.parquet(str(tmp_path / "wc"))
    assert counts.agg(F.sum("count")).first()[0] == text.line_tokens(spark, small_dir).count()
    text.run_labelled_text(spark, small_dir, str(tmp_path / "labelled"))
    lines = spark.read.text(str(tmp_path / "labelled"))
    assert lines.count() == text.labelled_text_output(spark, small_dir).count()
    assert lines.where(~F.col("value").startswith("out> ")).count() == 0
    windows.run_window_min_with_late_output(spark, small_dir, str(tmp_path / "min"), str(tmp_path / "late"))
    assert spark.read.parquet(str(tmp_path / "late")).count() == windows.late_readings_side_output(spark, small_dir).count()
