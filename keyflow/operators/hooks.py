"""User-function hooks: per-task mapping, window folds and whole-window functions.

Built-in Column expressions come first everywhere; these hooks are for logic
that cannot be written as one.

* ``map_with_task_context``: a pandas mapping with per-task setup and
  teardown (opening a client once per task, say). Arrow batches, not rows.
* ``window_reduce``: a pairwise fold of each sensor's readings per event-time
  window in arrival order, written as a Column lambda so it runs inside the
  JVM. It folds in two levels (per arrival chunk, then over the chunk
  results), which is exact for associative functions - the same requirement
  an incremental window reduce places on its function.
* ``window_apply``: a pandas function given the key, the window bounds and
  all rows of the window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyflow.functions.order import arrival_key
from keyflow.operators.lateness import event_ms, window_start_ms
from keyflow.operators.scan import time_chunk


def map_with_task_context(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, int, object], pd.DataFrame],
    schema: StructType | str,
    setup: Callable[[int], object] | None = None,
    teardown: Callable[[object], None] | None = None,
) -> DataFrame:
    """Run ``fn(batch, task_index, resource)`` over Arrow batches of each task.

    ``setup(task_index)`` runs once per task before the first batch and its
    result is passed to every call; ``teardown(resource)`` runs once after the
    last batch, also when a batch fails.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        index = ctx.partitionId() if ctx is not None else 0
        resource = setup(index) if setup else None
        try:
            for batch in batches:
                yield fn(batch, index, resource)
        finally:
            if teardown:
                teardown(resource)

    return df.mapInPandas(run, schema)


def tag_task_index(batch: pd.DataFrame, task_index: int, _resource: object) -> pd.DataFrame:
    """``(kafka_partition, kafka_offset, id, task_index)`` for each row of a batch."""
    return pd.DataFrame(
        {
            "kafka_partition": batch["kafka_partition"],
            "kafka_offset": batch["kafka_offset"],
            "id": batch["id"],
            "task_index": pd.Series([task_index] * len(batch), dtype="int32"),
        }
    )


TASK_INDEX_SCHEMA = "kafka_partition int, kafka_offset bigint, id string, task_index int"


def keep_max_with_latest_ts(acc: Column, x: Column) -> Column:
    """The default window reducer: highest temperature so far with the newer reading's timestamp."""
    return F.struct(
        x["a"].alias("a"),
        x["ts"].alias("ts"),
        F.greatest(acc["temperature"], x["temperature"]).alias("temperature"),
    )


def _fold(values: Column, reducer: Callable[[Column, Column], Column]) -> Column:
    ordered = F.array_sort(values)
    return F.aggregate(F.slice(ordered, 2, F.greatest(F.size(ordered) - 1, F.lit(0))), ordered[0], reducer)


def window_reduce(
    readings: DataFrame,
    size_seconds: int = 15,
    reducer: Callable[[Column, Column], Column] = keep_max_with_latest_ts,
    chunk_seconds: int = 1,
) -> DataFrame:
    """``id, window_start, window_end, ts, temperature``: the fold of each window's readings.

    Elements are ``struct(a, ts, temperature)`` with ``a`` the arrival order;
    the reducer must return the same struct shape. The first level gathers the
    readings of one sensor, window and second of arrival, so a group is bounded
    by the sensor's rate per second, not by the window's total.
    """
    elem = F.struct(arrival_key().alias("a"), F.col("ts").alias("ts"), F.col("temperature").alias("temperature"))
    w = F.window("event_time", f"{size_seconds} seconds")
    partial = (
        readings.groupBy("id", w.alias("w"), time_chunk("broker_ts", chunk_seconds).alias("_chunk"))
        .agg(F.collect_list(elem).alias("_elems"))
        .select("id", "w", "_chunk", _fold(F.col("_elems"), reducer).alias("_part"))
    )
    ordered_parts = F.struct(F.col("_chunk").alias("c"), F.col("_part").alias("p"))
    whole = partial.groupBy("id", "w").agg(F.collect_list(ordered_parts).alias("_parts"))
    parts = F.transform(F.array_sort(F.col("_parts")), lambda s: s["p"])
    folded = F.aggregate(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), parts[0], reducer)
    return whole.select(
        "id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        folded["ts"].alias("ts"),
        folded["temperature"].alias("temperature"),
    )


WINDOW_COUNT_SCHEMA = "id string, window_end_ms bigint, count bigint"


def count_window_rows(key: tuple, start_ms: int, end_ms: int, rows: pd.DataFrame) -> list[tuple]:
    """The default whole-window function: one row ``(id, window end in ms, number of rows)``."""
    return [(key[0], end_ms, len(rows))]


def window_apply(
    readings: DataFrame,
    fn: Callable[[tuple, int, int, pd.DataFrame], list[tuple]] = count_window_rows,
    schema: StructType | str = WINDOW_COUNT_SCHEMA,
    size_seconds: int = 15,
    columns: tuple[str, ...] = ("kafka_partition", "kafka_offset", "broker_ts", "ts", "temperature"),
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply ``fn(key, start_ms, end_ms, rows)`` to every sensor's event-time window.

    ``fn`` gets the window's rows as a pandas frame in arrival order and
    returns the output rows as tuples in ``schema`` order, any number of them.

    Rows are hash-partitioned by ``(sensor, window)`` and sorted within each
    partition by window and arrival, so every window's rows are contiguous;
    one pandas pass per task cuts the sorted batches at window boundaries and
    calls ``fn`` once per window, with no per-window round trip to the JVM. A
    group is one sensor's readings in one window, bounded by its reading rate
    over ``size_seconds``; a hot sensor's windows spread over all partitions.
    The partition count is explicit (the session's shuffle partitions by
    default) so that the Python work is never folded into a few tasks.
    """
    spark = readings.sparkSession
    out_schema = spark.createDataFrame([], schema).schema
    names = out_schema.names
    size_ms = size_seconds * 1000
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = readings.select(
        "id",
        window_start_ms(event_ms(F.col("ts")), size_ms).alias("window_start_ms"),
        *columns,
    )
    order = ["id", "window_start_ms", "broker_ts", "kafka_partition", "kafka_offset"]
    keyed = keyed.where("window_start_ms IS NOT NULL")  # null: the time in milliseconds is no 64-bit number
    ordered = keyed.repartition(n, "id", "window_start_ms").sortWithinPartitions(*order)

    def windows_of(batch: pd.DataFrame, bounds: np.ndarray, out: list) -> None:
        ids, starts = batch["id"].to_numpy(), batch["window_start_ms"].to_numpy()
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            start_ms = int(starts[lo])
            out.extend(fn((ids[lo],), start_ms, start_ms + size_ms, batch.iloc[lo:hi]))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = None
        for batch in batches:
            if pending is not None:
                batch = pd.concat([pending, batch], ignore_index=True)
            if batch.empty:
                continue
            ids, starts = batch["id"].to_numpy(), batch["window_start_ms"].to_numpy()
            new = np.ones(len(batch), dtype=bool)
            new[1:] = (ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1])
            bounds = np.append(np.flatnonzero(new), len(batch))
            out: list = []
            # The last window may continue in the next batch, so it waits.
            windows_of(batch, bounds[:-1], out)
            pending = batch.iloc[bounds[-2]:].reset_index(drop=True)
            if out:
                yield pd.DataFrame.from_records(out, columns=names)
        if pending is not None and len(pending):
            out = []
            windows_of(pending, np.array([0, len(pending)]), out)
            yield pd.DataFrame.from_records(out, columns=names)

    return ordered.mapInPandas(run, out_schema)
