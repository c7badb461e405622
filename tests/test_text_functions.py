import math

import pytest
from pyspark.sql import functions as F

from keyflow.functions.text import java_double_text, java_split, label_line, strip_one_cr, utf16_length


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("", [""]),
        (" ", []),
        ("   ", []),
        (" a b ", ["", "a", "b"]),
        ("a  b", ["a", "", "b"]),
        ("a\tb c", ["a\tb", "c"]),
        (None, None),
    ],
)
def test_split_on_space_follows_java(spark, text, expected):
    assert _one(spark, java_split("v", " "), text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("a,b,,", ["a", "b"]), ("a,\n", ["a", "\n"]), (",,,", []), (",a", ["", "a"]), ("a,,b", ["a", "", "b"]), ("", [""]), ("a,b\r", ["a", "b\r"])],
)
def test_split_on_comma_follows_java(spark, text, expected):
    assert _one(spark, java_split("v", ","), text) == expected


@pytest.mark.parametrize(
    "text, units",
    [("a\U0001F600", 3), ("", 0), ("﻿sensor_1", 9), ("ab\r", 3), ("é", 1), ("中文", 2)],
)
def test_utf16_length_counts_code_units(spark, text, units):
    assert _one(spark, utf16_length("v"), text) == units


@pytest.mark.parametrize(
    "value, text",
    [
        (30.0, "30.0"),
        (5.2, "5.2"),
        (1e7, "1.0E7"),
        (1e-4, "1.0E-4"),
        (0.001, "0.001"),
        (9999999.0, "9999999.0"),
        (-0.0, "-0.0"),
        (math.nan, "NaN"),
        (math.inf, "Infinity"),
        (-math.inf, "-Infinity"),
        (34.21, "34.21"),
    ],
)
def test_double_text_is_java_text(spark, value, text):
    assert _one(spark, java_double_text("v"), value, "v double") == text


def test_label_and_carriage_return(spark):
    assert _one(spark, label_line("out", "v"), "x y") == "out> x y"
    assert _one(spark, label_line("", "v"), "x y") == "x y"
    assert _one(spark, strip_one_cr("v"), "a\r\r") == "a\r"
    assert _one(spark, F.col("v").startswith("sensor_1"), "sensor_10,1,2") is True
