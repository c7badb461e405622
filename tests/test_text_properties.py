"""The Java text rules against plain Python statements of them, on many random strings at once."""

import random

from pyspark.sql import functions as F

from keyflow.functions.text import java_split, utf16_length


def java_split_rule(text: str, sep: str) -> list[str]:
    """String.split with a literal one-character separator: trailing empty strings dropped."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_and_length_on_random_strings(spark):
    rng = random.Random(11)
    alphabet = ["a", "b", " ", " ", ",", ",", "\t", "\r", "\n", "é", "\U0001F600", "﻿"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(600)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select(
        "i", java_split("t", " ").alias("by_space"), java_split("t", ",").alias("by_comma"), utf16_length("t").alias("n")
    ).collect()
    assert len(rows) == 600
    for r in rows:
        t = texts[r["i"]]
        assert r["by_space"] == java_split_rule(t, " "), repr(t)
        assert r["by_comma"] == java_split_rule(t, ","), repr(t)
        assert r["n"] == len(t.encode("utf-16-le")) // 2, repr(t)


def test_word_counts_sum_to_token_count(spark):
    rng = random.Random(3)
    words = ["the", "The", "the,", "", " ", "a\tb", "café", "café"]
    lines = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 6))) for _ in range(300)]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_path string, line_no long, line string")
    from keyflow.operators import words as word_ops

    counts = {r["word"]: r["count"] for r in word_ops.word_counts_from_lines(df).collect()}
    expected = {}
    for line in lines:
        for w in java_split_rule(line, " "):
            expected[w] = expected.get(w, 0) + 1
    assert counts == expected
    assert word_ops.line_tokens(df).count() == sum(expected.values())
    assert df.where(F.col("line") == "").count() <= counts.get("", 0)
