"""Token files cut anywhere, and tool calls in any order. All chats here are made up for the tests."""

import json
import math
import random
from collections import Counter

import numpy as np
import pytest

from keyflow.llm import token_counts
from keyflow.llm.token_counts import count_tokens, read_token_blocks
from keyflow.llm.tool_calls import call_steps, check_schema, faults, link_tool_calls


def test_documents_over_many_blocks(spark):
    numbers = np.random.default_rng(4)
    rows, expected = [], []
    for file in ("a", "b", "c"):
        ids = numbers.integers(0, 40, 700).astype("<u4")  # id 7 ends a document
        ids[100:300] = 1
        if file == "b":
            ids[-1] = 7
        ends = np.flatnonzero(ids == 7)
        starts = np.append(0, ends + 1)
        expected += [(file, k, int(a), int(b - a), True) for k, (a, b) in enumerate(zip(starts, ends))]
        if starts[-1] < len(ids):
            expected.append((file, len(ends), int(starts[-1]), int(len(ids) - starts[-1]), False))
        cuts = [0, 0, *sorted(numbers.integers(0, 700, 20).tolist()), 700]
        rows += [(file, k, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    rows.append(("empty", 0, None))
    blocks = spark.createDataFrame(rows, "file string, block long, tokens binary").repartition(5)
    assert sorted(tuple(r) for r in count_tokens(blocks, 7).collect()) == sorted(expected)
    assert count_tokens(blocks.limit(0), 7).count() == 0


def test_token_files_are_read_in_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK_TOKENS", 8)
    monkeypatch.setattr(token_counts, "RANGE_BLOCKS", 2)
    ids = np.arange(1001, dtype="<u4") % 90
    ids.tofile(tmp_path / "a b.bin")
    (tmp_path / "empty.bin").touch()
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 1000)  # whole files of this size cannot be read
    try:
        blocks = read_token_blocks(spark, str(tmp_path)).collect()
        counts = count_tokens(read_token_blocks(spark, str(tmp_path)), 89).collect()
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert b"".join(r["tokens"] for r in sorted(blocks, key=lambda r: r["block"])) == ids.tobytes()
    assert len(blocks) == 126
    assert sorted((r["start"], r["n_tokens"]) for r in counts) == [(90 * k, 89 if k < 11 else 11) for k in range(12)]


SCHEMAS = {"add": {"type": "object", "properties": {"a": {"type": "integer"}}, "required": ["a"], "additionalProperties": False}}


CALLS = "conv_id long, turn long, call_id string, after array<string>, name string, arguments string"
RESULTS = "conv_id long, turn long, call_id string, content string"


def test_calls_meet_their_results(spark):
    """All calls are made up for the test."""
    chain = [(1, k, f"c{k}", [f"c{k - 1}"], "add", '{"a": %d}' % k) for k in range(40)]
    deep = "[" * 100_000
    odd = [
        (2, 0, "x", ["y"], "add", '{"b": 1}'),
        (2, 1, "y", ["x"], "add", "not json"),
        (2, 2, "z", None, "unknown", None),
        (2, 3, "z", ["gone"], "add", '{"a": 1}'),
        (2, 4, None, ["z", "y"], "add", '{"a": "\\ud83d"}'),
        (None, 0, "c1", None, "add", deep),
        (None, None, "c1", None, "add", '{"a": 2}'),
    ]
    calls = spark.createDataFrame(chain + odd, CALLS)
    results = [(1, 9, "c3", "later"), (1, 5, "c3", "first"), (1, 0, "c3", "early"), (2, 9, "lost", None), (2, 3, "z", "of the second"), (2, 2, None, "?")]
    rows = link_tool_calls(calls, spark.createDataFrame(results, RESULTS), SCHEMAS).collect()
    assert Counter(r["status"] for r in rows) == {"answered": 2, "unanswered": 45, "orphan": 3, "repeated": 1}
    row = {(r["conv_id"], r["turn"], r["call_id"]): r for r in rows if r["status"] in ("answered", "unanswered")}
    assert [row[1, k, f"c{k}"]["step"] for k in range(40)] == list(range(40))
    assert row[1, 3, "c3"]["message"] == '{"arguments":{"a":3},"id":"c3","name":"add","result":"first"}'
    assert row[2, 0, "x"]["step"] is None and row[2, 0, "x"]["faults"] == ["$.a: missing", "$.b: unknown"]
    assert row[2, 1, "y"]["faults"] == ["$: not JSON"] and row[2, 2, "z"]["faults"] == ["$: not JSON", "unknown tool"]
    assert (row[2, 3, "z"]["status"], row[2, 3, "z"]["step"], row[2, 4, None]["step"]) == ("answered", 0, None)
    assert row[2, 4, None]["faults"] == ["$: half of a character pair", "$.a: not of type integer"]
    assert json.loads(row[2, 4, None]["message"])["arguments"] == {"a": "\ud83d"}
    assert row[None, 0, "c1"]["faults"] == ["$: nested too deeply"]
    assert link_tool_calls(calls.limit(0), spark.createDataFrame([], RESULTS), SCHEMAS).count() == 0


def test_steps_follow_the_longest_way(spark):
    """Random graphs, some with circles, against a search for the longest way."""
    rng = random.Random(4)
    waits = {n: sorted({rng.randrange(n) for _ in range(rng.choice([0, 1, 1, 2, 3]))}) if n else [] for n in range(120)}
    waits[100], waits[60] = [60], [100, 3]  # a circle of two
    steps = {}

    def step(n, above=()):
        if n in above:
            return math.inf
        if n not in steps:
            found = max((step(up, (*above, n)) + 1 for up in waits[n]), default=0)
            if above and found == math.inf:
                return found
            steps[n] = found
        return steps[n]

    edges = spark.createDataFrame([(n, up) for n, ups in waits.items() for up in ups], "call long, up long")
    found = {r["call"]: r["step"] for r in call_steps(spark.range(120).withColumnRenamed("id", "call"), edges).collect()}
    assert found == {n: None if step(n) == math.inf else step(n) for n in waits}
    assert None in found.values()


def test_long_waits_keep_plans_small(spark):
    """Each call waits for the two before it, which takes a round for each."""
    edges = spark.createDataFrame([(n, n - back) for n in range(10) for back in (1, 2) if n >= back], "call long, up long")
    steps = call_steps(spark.range(10).withColumnRenamed("id", "call"), edges)
    assert {r["call"]: r["step"] for r in steps.collect()} == {n: n for n in range(10)}
    assert len(str(steps._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 12


def test_schema_faults():
    schema = {"type": "array", "items": {"enum": [1, "a"]}}
    assert faults([1, "a", 2], schema) == ["$[2]: not one of the listed values"]
    assert faults(True, {"type": "integer"}) == ["$: not of type integer"]


@pytest.mark.parametrize(
    "schema, good, bad",
    [
        ({"type": ["string", "null"]}, [None, "a"], [1]),
        ({"anyOf": [{"type": "string"}, {"minimum": 3, "type": "integer"}]}, ["a", 3, 3.0], [2, True]),
        ({"oneOf": [{"multipleOf": 0.1}, {"multipleOf": 0.25}]}, [0.3], [0.5, 0.33]),
        ({"$ref": "#/$defs/a", "$defs": {"a": {"items": {"$ref": "#/$defs/a"}, "maxItems": 1}}}, [[[]]], [[[1, 2]]]),
        ({"const": 1}, [1, 1.0], [True, "1"]),
        ({"pattern": "^a", "minLength": 2, "maxLength": 3}, ["ab", 5], ["a", "abcd", "ba"]),
        ({"if": {"required": ["a"]}, "then": {"required": ["b"]}}, [{}, {"a": 1, "b": 1}], [{"a": 1}]),
        ({"patternProperties": {"^x": {"type": "null"}}, "additionalProperties": False}, [{"x1": None}], [{"x1": 1}, {"y": None}]),
        ({"uniqueItems": True, "contains": {"const": 2}}, [[1, 2]], [[2, 2.0], [1]]),
    ],
)
def test_schema_keywords(schema, good, bad):
    check_schema(schema)
    assert [faults(v, schema) for v in good] == [[]] * len(good)
    assert all(faults(v, schema) for v in bad)


@pytest.mark.parametrize("schema", [{"items": {"unevaluatedItems": False}}, {"$ref": "#"}, {"$ref": "http://a/b"}, {"type": "text"}, {"pattern": "("}])
def test_schemas_that_cannot_be_applied_are_refused(schema):
    with pytest.raises(ValueError):
        check_schema(schema)
