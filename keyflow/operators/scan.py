"""Running aggregates in a total order that never put a whole key in one task.

A running aggregate per key (a running count, maximum or minimum in arrival
order) is a SQL window ``partitionBy(key).orderBy(order)``. That window sends
every row of a key to one task, and one sensor or word can hold a large share
of all rows; with no key at all (a global running maximum) it sends the whole
table to one task. Here the order is cut into *chunks* - a numeric column that
never decreases along the order, such as the second or minute of arrival - and
the aggregate is computed in three steps:

1. a running window per ``(key, chunk)``, which spreads a hot key (or the
   whole table) over as many tasks as it has chunks;
2. one total per ``(key, chunk)`` (partial-then-final aggregation), and the
   running total over the earlier chunks of the key. The chunk totals are
   themselves scanned in two levels - blocks of ``fanout`` chunks, then chunks
   inside a block - so no task ever orders more than ``fanout`` chunk rows or
   one row per block;
3. a join of the two on ``(key, chunk)`` and a combine.

Counts and sums combine by addition, maxima with ``greatest`` and minima with
``least``; structs are allowed, so an arg-max is the maximum of a struct whose
first field is the value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KINDS = ("count", "sum", "max", "min")
DEFAULT_FANOUT = 1024


def _agg(kind: str, expr: Column) -> Column:
    if kind == "count":
        return F.count(expr)
    if kind == "sum":
        return F.sum(expr)
    if kind == "max":
        return F.max(expr)
    if kind == "min":
        return F.min(expr)
    raise ValueError(f"unknown aggregate kind {kind!r}; expected one of {_KINDS}")


def _rollup(kind: str, total: Column) -> Column:
    """Aggregate of partial results: counts add up, the rest re-aggregate."""
    return F.sum(total) if kind in ("count", "sum") else _agg(kind, total)


def _merge(kind: str, a: Column, b: Column) -> Column:
    """Merge two partial results, either of which may be null (empty)."""
    if kind in ("count", "sum"):
        return F.coalesce(a + b, a, b)
    if kind == "max":
        return F.greatest(a, b)
    return F.least(a, b)


def _exclusive_chunk_prefix(totals: DataFrame, keys: list[str], kinds: dict[str, str], fanout: int) -> DataFrame:
    """``keys, _chunk, _carry_<name>``: the aggregate of all earlier chunks of the key.

    One window per ``(key, block)`` gives each chunk both its exclusive and
    inclusive prefix inside the block; the block totals are read off the
    inclusive prefix of the same window, so both uses share one exchange of
    the chunk totals (and the totals are computed once). Spark shares it only if
    both read the same rows, so ``totals`` has no null keys or chunks, and the
    join is a left one: an inner join would first filter one side by ``_block``.
    """
    blocks = totals.withColumn("_block", F.floor(F.col("_chunk") / F.lit(fanout)).cast("bigint"))
    in_block = Window.partitionBy(*keys, "_block").orderBy("_chunk")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_block.rowsBetween(Window.unboundedPreceding, 0)
    within = blocks.select(
        *keys,
        "_block",
        "_chunk",
        *[_rollup(kind, F.col(f"_tot_{name}")).over(before).alias(f"_ccarry_{name}") for name, kind in kinds.items()],
        *[_rollup(kind, F.col(f"_tot_{name}")).over(upto).alias(f"_cincl_{name}") for name, kind in kinds.items()],
    )

    def block_total(name: str, kind: str) -> Column:
        incl = F.col(f"_cincl_{name}")
        return (F.max_by(incl, F.col("_chunk")) if kind in ("count", "sum") else _agg(kind, incl)).alias(f"_btot_{name}")

    block_totals = within.groupBy(*keys, "_block").agg(*[block_total(name, kind) for name, kind in kinds.items()])
    before_block = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_carry = block_totals.select(
        *keys,
        "_block",
        *[_rollup(kind, F.col(f"_btot_{name}")).over(before_block).alias(f"_bcarry_{name}") for name, kind in kinds.items()],
    )
    return within.join(block_carry, on=[*keys, "_block"], how="left").select(
        *keys,
        "_chunk",
        *[
            _merge(kind, F.col(f"_bcarry_{name}"), F.col(f"_ccarry_{name}")).alias(f"_carry_{name}")
            for name, kind in kinds.items()
        ],
    )


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    chunk: Column,
    aggs: dict[str, tuple[str, Column]],
    inclusive: bool = True,
    fanout: int = DEFAULT_FANOUT,
) -> DataFrame:
    """Add one column per entry of ``aggs``: ``name -> (kind, expression)``.

    Each value aggregates the rows of the same key that come before the row in
    ``order`` - and the row itself when ``inclusive``. ``keys`` may be empty
    for a running aggregate over the whole table. ``chunk`` must be an integer
    that never decreases along ``order`` within a key; key columns must not be
    null. ``order`` must be a total order within a key for the result to be
    deterministic.
    """
    keys = list(keys)
    kinds = {name: kind for name, (kind, _) in aggs.items()}
    df = df.withColumn("_chunk", chunk.cast("bigint"))
    for key in [*keys, "_chunk"]:
        df = df.where(F.col(key).isNotNull())
    for name, (_, expr) in aggs.items():
        df = df.withColumn(f"_in_{name}", expr)
    end = 0 if inclusive else -1
    local_w = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = df.select(
        "*",
        *[_agg(kind, F.col(f"_in_{name}")).over(local_w).alias(f"_local_{name}") for name, kind in kinds.items()],
    )
    totals = df.groupBy(*keys, "_chunk").agg(
        *[_agg(kind, F.col(f"_in_{name}")).alias(f"_tot_{name}") for name, kind in kinds.items()]
    )
    carry = _exclusive_chunk_prefix(totals, keys, kinds, fanout)
    out = local.join(carry, on=[*keys, "_chunk"], how="inner")
    for name, kind in kinds.items():
        carry_col, local_col = F.col(f"_carry_{name}"), F.col(f"_local_{name}")
        if kind == "count":
            value = F.coalesce(carry_col, F.lit(0)) + F.coalesce(local_col, F.lit(0))
        else:
            value = _merge(kind, carry_col, local_col)
        out = out.withColumn(name, value)
    drop = ["_chunk"] + [f"_{p}_{n}" for n in kinds for p in ("in", "local", "carry")]
    return out.drop(*drop)


def time_chunk(ts_col: str, seconds: int) -> Column:
    """Chunk of a timestamp column: ``seconds``-long buckets since the epoch."""
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(seconds * 1_000_000)).cast("bigint")


def sorted_index(df: DataFrame, column: str, name: str) -> DataFrame:
    """Distinct values of ``column`` with an integer ``name`` that rises with the value.

    A global sort range-partitions the values; ``monotonically_increasing_id``
    then numbers them in partition order, so the numbers rise with the sort
    order without collecting anything in one task (they are not contiguous).
    """
    return df.select(column).distinct().orderBy(column).select(
        column, F.monotonically_increasing_id().alias(name)
    )


def chunk_seconds_for(
    times: DataFrame,
    time_col: str,
    target_rows: int = 1_000_000,
    key_share: float = 1.0,
    min_chunks: int = 32,
    max_seconds: int = 86_400,
) -> int:
    """A chunk width in seconds that puts about ``target_rows`` rows in a chunk.

    One aggregate (row count and time span of ``time_col``) gives the data's
    density. ``key_share`` is the largest share of rows one key may hold: a
    per-key scan sized for a key with a third of all rows passes 1/3, so even
    that key's chunks stay near the target. The width is at most
    ``span / min_chunks`` (enough chunks to keep every core busy) and at most
    ``max_seconds``, and at least one second.
    """
    row = times.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.unix_seconds(F.col(time_col))).alias("lo"),
        F.max(F.unix_seconds(F.col(time_col))).alias("hi"),
    ).first()
    n, lo, hi = row["n"], row["lo"], row["hi"]
    if not n or lo is None:
        return 1
    span = max(1, hi - lo + 1)
    width = span * target_rows / (n * max(key_share, 1e-9))
    width = min(width, span / min_chunks, max_seconds)
    return max(1, int(width))


def parts_for(rows: DataFrame, target_rows: int = 250_000) -> int:
    """How many partitions hold at most about ``target_rows`` rows each, so that sorting one takes bounded memory.

    There are at least as many as tasks run at once.
    """
    return max(rows.count() // target_rows + 1, rows.sparkSession.sparkContext.defaultParallelism)
