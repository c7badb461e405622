"""Running a stream to completion over the data present, with a checkpoint.

``drain`` starts a query with ``trigger(availableNow=True)``: it processes
everything the source holds in one or more micro-batches and stops. Run again
with the same checkpoint, it continues after the last committed batch, which
is how a stopped job resumes without skipping or repeating input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def drain_to_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    output_mode: str = "append",
    timeout_seconds: float | None = None,
) -> StreamingQuery:
    """Write a stream to a file sink (exactly once through the sink's own log) until the input is drained."""
    writer = stream.writeStream.format(fmt).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = writer.trigger(availableNow=True).start(path)
    query.awaitTermination(timeout_seconds)
    return query


def drain_each_batch(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    timeout_seconds: float | None = None,
) -> StreamingQuery:
    """Hand every micro-batch to ``handle(batch, batch_id)`` until the input is drained.

    ``handle`` must be idempotent per ``batch_id``: after a failure the last
    batch is handed over again.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout_seconds)
    return query
