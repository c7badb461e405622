"""Tool calls of chats, linked with their results and written as canonical JSON.

Calls and results meet by chat and call id, and by turn where a chat uses an id
again: a result belongs to the latest call before it. Both are found in scans that split
long chats, so neither a long chat nor a busy tool has to fit in one task.

A call may name any number of calls whose results it uses. Its step is one more
than the largest step among them, so ordering a chat by step is a topological
order. Steps are found by looking further back in each round: a call that waits
for one other call takes over what that one waits for. A chain of a million
calls takes twenty rounds.

Arguments are checked against the tool's JSON schema, and a schema with keywords
that are not supported is refused before the job starts. They are written with sorted keys and no
spaces, so that equal calls give equal text.

Defined cases: every call and every result comes back. A call without a result
or without an id has status ``unanswered``, a result without a call ``orphan``. Of several
results for a call the earliest counts, the others have status ``repeated``. Calls
in a circle, and those that wait for them, have no step. A call that doesn't exist is not
waited for. Arguments with half of a character pair, or nested too deeply to check, are faults.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Iterator
from fractions import Fraction
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.scan import running_aggregates
from keyflow.session import materialize, stored

#: Turns of a chat that are scanned in one task.
SCAN_TURNS = 1024
#: The step of calls that wait in circles.
NEVER = 1 << 62
HALF_PAIR = re.compile("[\ud800-\udfff]")

TYPES = {
    "object": dict,
    "array": list,
    "string": str,
    "boolean": bool,
    "integer": int,
    "number": (int, float),
    "null": type(None),
}


#: Keywords that hold one schema, a list of them, or schemas by name. Those in ``SAME`` are about the value itself.
ONE = {"additionalProperties", "propertyNames", "items", "additionalItems", "contains", "not", "if", "then", "else"}
MANY = {"prefixItems", "anyOf", "allOf", "oneOf"}
NAMED = {"properties", "patternProperties", "$defs", "definitions"}
SAME = {"anyOf", "allOf", "oneOf", "not", "if", "then", "else"}
#: Keyword, the types it is about, when it is broken, and what is said then.
LIMITS = [
    ("minimum", (int, float), lambda v, x: v < x, "less than"),
    ("maximum", (int, float), lambda v, x: v > x, "more than"),
    ("exclusiveMinimum", (int, float), lambda v, x: v <= x, "not more than"),
    ("exclusiveMaximum", (int, float), lambda v, x: v >= x, "not less than"),
    ("multipleOf", (int, float), lambda v, x: not math.isfinite(v) or Fraction(str(v)) % Fraction(str(x)) != 0, "not a multiple of"),
    ("minLength", str, lambda v, x: len(v) < x, "shorter than"),
    ("maxLength", str, lambda v, x: len(v) > x, "longer than"),
    ("pattern", str, lambda v, x: not re.search(x, v), "does not match"),
    ("minItems", list, lambda v, x: len(v) < x, "fewer items than"),
    ("maxItems", list, lambda v, x: len(v) > x, "more items than"),
    ("minProperties", dict, lambda v, x: len(v) < x, "fewer properties than"),
    ("maxProperties", dict, lambda v, x: len(v) > x, "more properties than"),
]
PLAIN = {"type", "enum", "const", "required", "uniqueItems", "minContains", "maxContains", "$ref", *(k for k, *_ in LIMITS)}
#: These describe a value and never reject one.
NOTES = {"$schema", "$id", "$comment", "title", "description", "default", "examples", "format", "deprecated", "readOnly", "writeOnly"}


def referred(root: dict | bool, ref: str) -> dict | bool:
    """The part of ``root`` that a reference such as ``#/$defs/name`` names."""
    if ref != "#" and not ref.startswith("#/"):
        raise ValueError(f"unsupported reference {ref}")
    part = root
    for name in unquote(ref).split("/")[1:]:
        name = name.replace("~1", "/").replace("~0", "~")
        try:
            part = part[int(name)] if isinstance(part, list) else part[name]
        except (KeyError, IndexError, TypeError, ValueError):
            raise ValueError(f"no schema at {ref}") from None
    return part


def check_schema(root: dict | bool) -> None:
    """Raises ``ValueError`` for a schema that ``faults`` cannot apply in full."""
    waiting, done = [root], set()

    def visit(schema: dict | bool, around: frozenset) -> None:
        if isinstance(schema, bool):
            return
        if not isinstance(schema, dict):
            raise ValueError(f"not a schema: {schema!r}")
        if id(schema) in around:
            raise ValueError("a schema refers to itself for the same value")
        if id(schema) in done:
            return
        if unknown := schema.keys() - ONE - MANY - NAMED - PLAIN - NOTES:
            raise ValueError(f"unsupported schema keywords: {', '.join(sorted(unknown))}")
        kinds = schema.get("type", [])
        if unknown := set([kinds] if isinstance(kinds, str) else kinds) - TYPES.keys():
            raise ValueError(f"unknown types: {', '.join(sorted(unknown))}")
        for pattern in [schema.get("pattern", ""), *schema.get("patternProperties", {})]:
            try:
                re.compile(pattern)
            except re.error as error:
                raise ValueError(f"unsupported pattern {pattern}: {error}") from None
        for key in schema.keys() & (ONE | MANY | NAMED):
            part = schema[key]
            parts = part.values() if key in NAMED else part if isinstance(part, list) else [part]
            for inner in parts:
                if key in SAME:
                    visit(inner, around | {id(schema)})
                else:
                    waiting.append(inner)
        if "$ref" in schema:
            visit(referred(root, schema["$ref"]), around | {id(schema)})
        done.add(id(schema))

    while waiting:
        visit(waiting.pop(), frozenset())


def has_type(value: object, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, TYPES[kind]) or (kind == "integer" and isinstance(value, float) and value.is_integer())


def comparable(value: object) -> str:
    """Equal for equal JSON values: 1 and 1.0 are, 1 and true are not."""
    return canonical(json.loads(canonical(value), parse_float=lambda t: int(float(t)) if float(t).is_integer() else float(t)))


def faults(value: object, schema: dict | bool, path: str = "$", root: dict | bool | None = None) -> list[str]:
    """Where and why ``value`` breaks a JSON schema that ``check_schema`` accepts."""
    if isinstance(schema, bool):
        return [] if schema else [f"{path}: not allowed"]
    root = schema if root is None else root

    def inner(part: dict | bool, item: object = value, at: str = path) -> list[str]:
        return faults(item, part, at, root)

    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(has_type(value, k) for k in kinds):
        return [f"{path}: not of type {' or '.join(kinds)}"]
    found = []
    if "enum" in schema and comparable(value) not in map(comparable, schema["enum"]):
        found.append(f"{path}: not one of the listed values")
    if "const" in schema and comparable(value) != comparable(schema["const"]):
        found.append(f"{path}: not the fixed value")
    for key, types, broken, said in LIMITS:
        if key in schema and isinstance(value, types) and not isinstance(value, bool) and broken(value, schema[key]):
            found.append(f"{path}: {said} {schema[key]}")
    if "$ref" in schema:
        found += inner(referred(root, schema["$ref"]))
    for part in schema.get("allOf", []):
        found += inner(part)
    if "anyOf" in schema and all(inner(part) for part in schema["anyOf"]):
        found.append(f"{path}: fits none of the schemas")
    if "oneOf" in schema and (n := sum(not inner(part) for part in schema["oneOf"])) != 1:
        found.append(f"{path}: fits {n} of the schemas, not one")
    if "not" in schema and not inner(schema["not"]):
        found.append(f"{path}: fits the excluded schema")
    if "if" in schema:
        found += inner(schema.get("else" if inner(schema["if"]) else "then", True))
    if isinstance(value, dict):
        properties, patterns = schema.get("properties", {}), schema.get("patternProperties", {})
        found += [f"{path}.{name}: missing" for name in schema.get("required", []) if name not in value]
        others = schema.get("additionalProperties", True)
        for name in sorted(value):
            parts = [properties[name]] if name in properties else []
            parts += [part for pattern, part in patterns.items() if re.search(pattern, name)]
            if not parts and others is False:
                found.append(f"{path}.{name}: unknown")
            for part in parts or [others] * (others is not False):
                found += inner(part, value[name], f"{path}.{name}")
            if inner(schema.get("propertyNames", True), name):
                found.append(f"{path}.{name}: name not allowed")
    if isinstance(value, list):
        items = schema.get("items", True)
        first = items if isinstance(items, list) else schema.get("prefixItems", [])
        rest = schema.get("additionalItems", True) if isinstance(items, list) else items
        for k, item in enumerate(value):
            found += inner(first[k] if k < len(first) else rest, item, f"{path}[{k}]")
        if schema.get("uniqueItems") and len(set(map(comparable, value))) < len(value):
            found.append(f"{path}: repeated items")
        if "contains" in schema:
            n = sum(not inner(schema["contains"], item) for item in value)
            if not schema.get("minContains", 1) <= n <= schema.get("maxContains", n):
                found.append(f"{path}: {n} items fit the schema of contained ones")
    return found


def canonical(value: object) -> str:
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return HALF_PAIR.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def with_earlier_calls(askers: DataFrame, calls: DataFrame) -> DataFrame:
    """``askers`` with ``call``, the latest call of their id up to their turn, or null.

    Both have ``conv_id, turn, call_id``, and ``call`` numbers the calls.
    """
    key = ["conv_id", "call_id"]
    turn = F.coalesce(F.col("turn"), F.lit(-1)).cast("long").alias("turn")
    events = calls.select(*key, turn, "call", F.lit(0).alias("asks")).unionByName(
        askers.select(*key, turn, "asker", F.lit(1).alias("asks")), allowMissingColumns=True
    )
    latest = F.when(F.col("asks") == 0, F.struct("turn", "call"))
    events = materialize(events.dropna(subset=key))
    scanned = running_aggregates(
        events, key, [F.col("turn"), F.col("asks")], F.floor(F.col("turn") / SCAN_TURNS), {"latest": ("max", latest)}
    )
    found = scanned.where("asks = 1").select("asker", F.col("latest.call").alias("call"))
    return askers.join(found, "asker", "left")


def prerequisites(calls: DataFrame) -> DataFrame:
    """``call, up``: the calls that each call waits for. Of an id that only comes later, the first."""
    named = calls.select("conv_id", "turn", "call", F.explode("after").alias("call_id"))
    # Asked for before the call's own turn, so that a call never waits for itself under a repeated id.
    asked = materialize(named.select("conv_id", (F.col("turn") - 1).alias("turn"), "call_id", F.col("call").alias("waiting")).withColumn(
        "asker", F.monotonically_increasing_id()
    ))
    first = calls.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "call"))["call"].alias("first"))
    found = with_earlier_calls(asked, calls).join(first, ["conv_id", "call_id"], "left")
    return found.select(F.col("waiting").alias("call"), F.coalesce("call", "first").alias("up")).dropna().distinct()


def call_steps(calls: DataFrame, edges: DataFrame) -> DataFrame:
    """``call, step`` for all ``calls``, given ``edges`` (``call, up``) to the calls that each waits for.

    Each round's tables are written and read back, so that the next round is planned by their true sizes.
    Estimates carried on from round to round would double their digits each time.
    """
    steps = stored(calls.select("call", F.lit(0).cast("long").alias("least")), "call_steps")
    edges = stored(edges.withColumn("more", F.lit(1).cast("long")), "call_steps")
    n = steps.count()
    while not edges.isEmpty():
        waits = edges.groupBy("call").agg(F.count(F.lit(1)).alias("n_up"), F.first("up").alias("next"), F.first("more").alias("next_more"))
        ups = steps.join(waits, "call", "left").select(F.col("call").alias("up"), "least", F.coalesce("n_up", F.lit(0)).alias("n_up"), "next", "next_more")
        seen = stored(edges.join(ups, "up"), "call_steps")
        if seen.where("n_up < 2").isEmpty():  # all that is left waits in circles
            seen = seen.withColumns({"n_up": F.lit(0), "least": F.lit(NEVER)})
        # A way longer than all calls goes round in a circle.
        circles = (F.col("n_up") == 1) & (F.col("more") + F.col("next_more") > n)
        raised = seen.where("n_up < 2").select("call", F.when(circles, NEVER).otherwise(F.least(F.col("least") + F.col("more"), F.lit(NEVER))).alias("least"))
        steps = stored(steps.unionByName(raised).groupBy("call").agg(F.max("least").alias("least")), "call_steps")
        further = seen.where((F.col("n_up") == 1) & ~circles).select("call", F.col("next").alias("up"), (F.col("more") + F.col("next_more")).alias("more"))
        waiting = seen.where("n_up > 1").select("call", "up", "more")
        edges = stored(waiting.unionByName(further).groupBy("call", "up").agg(F.max("more").alias("more")), "call_steps")
    return steps.select("call", F.when(F.col("least") < NEVER, F.col("least")).alias("step"))


def described(call: dict, schemas: dict[str, dict]) -> tuple[list[str], str]:
    """The faults of a call or result, and its canonical JSON."""
    message, problems = {"id": call["call_id"], "result": call["content"]}, []
    if call["status"] in ("answered", "unanswered"):
        try:
            arguments = json.loads(call["arguments"] or "")
            if HALF_PAIR.search(json.dumps(arguments, ensure_ascii=False)):
                problems.append("$: half of a character pair")
            problems += faults(arguments, schemas[call["name"]]) if call["name"] in schemas else ["unknown tool"]
            return problems, canonical(message | {"name": call["name"], "arguments": arguments})
        except RecursionError:
            problems = ["$: nested too deeply"]
        except ValueError:
            problems = ["$: not JSON"]
        problems += [] if call["name"] in schemas else ["unknown tool"]
        message |= {"name": call["name"], "arguments": call["arguments"]}
    return problems, canonical(message)


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call, and per result that answers none.

    ``calls``: ``conv_id, turn, call_id, after, name, arguments`` (JSON text),
    ``after`` being an array of call ids. ``results``: ``conv_id, turn, call_id,
    content``. Returns ``conv_id, turn, call_id, step, status, faults, message``,
    the message being the canonical JSON of the call with its result.
    """
    for schema in schemas.values():
        check_schema(schema)
    ids = ["conv_id", "turn", "call_id"]
    calls = materialize(calls.select(*ids, "after", "name", "arguments", F.monotonically_increasing_id().alias("call")))
    results = materialize(results.select(*ids, "content", F.monotonically_increasing_id().alias("asker")))
    matched = materialize(with_earlier_calls(results, calls))
    first = matched.where("call IS NOT NULL").groupBy("call").agg(F.min(F.struct("turn", "asker"))["asker"].alias("asker"))
    answers = first.join(matched.select("asker", "content"), "asker").select("call", "content", F.lit("answered").alias("status"))
    others = matched.join(first.select("asker"), "asker", "left_anti").select(
        *ids, "content", F.when(F.col("call").isNull(), "orphan").otherwise("repeated").alias("status")
    )
    linked = calls.join(call_steps(calls, prerequisites(calls)), "call").join(answers, "call", "left")
    linked = linked.drop("call", "after").fillna("unanswered", ["status"]).unionByName(others, allowMissingColumns=True)

    def written(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.select(["call_id", "name", "arguments", "content", "status"]).to_pylist()
            found, messages = zip(*(described(row, schemas) for row in rows)) if rows else ((), ())
            found = [[HALF_PAIR.sub("\ufffd", fault) for fault in faults_of] for faults_of in found]
            kept = [batch.column(c) for c in (*ids, "step", "status")]
            columns = [*kept, pa.array(found, pa.list_(pa.string())), pa.array(messages, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*ids, "step", "status", "faults", "message"])

    types = ", ".join(f"{c} {linked.schema[c].dataType.simpleString()}" for c in ids)
    return linked.mapInArrow(written, f"{types}, step long, status string, faults array<string>, message string")
