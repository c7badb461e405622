"""Search-index sink: one document per reading, every field as text, sent in bulk.

Documents carry no id by default, so each write appends, as a plain index
request does. ``with_document_id`` derives an id from the source message,
which makes a retried batch overwrite its own documents instead.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import java_double_text


def search_documents(readings: DataFrame) -> DataFrame:
    """``kafka_partition, kafka_offset, id, temp, timestamp``: the document of each reading."""
    return readings.select(
        "kafka_partition",
        "kafka_offset",
        F.col("id"),
        java_double_text("temperature").alias("temp"),
        F.col("ts").cast("string").alias("timestamp"),
    )


def with_document_id(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "doc_id", F.concat_ws(":", F.col("kafka_partition").cast("string"), F.col("kafka_offset").cast("string"))
    )


def bulk_body(rows: Iterable, index: str, doc_type: str | None) -> str:
    """The newline-delimited body of one bulk request."""
    lines = []
    for row in rows:
        action = {"_index": index}
        if doc_type:
            action["_type"] = doc_type
        doc_id = row["doc_id"] if "doc_id" in row else None
        if doc_id is not None:
            action["_id"] = doc_id
        lines.append(json.dumps({"index": action}))
        lines.append(json.dumps({"id": row["id"], "temp": row["temp"], "timestamp": row["timestamp"]}))
    return "\n".join(lines) + "\n"


def write_bulk(
    docs: DataFrame,
    send: Callable[[str], None],
    index: str = "senor",
    doc_type: str | None = "readingdata",
    batch_size: int = 1000,
) -> None:
    """Send the documents from every task in bulk requests of ``batch_size``.

    ``send(body)`` posts one bulk body to the index; it is injected so any
    HTTP client works.
    """

    def run(rows: Iterable) -> None:
        batch = []
        for row in rows:
            batch.append(row.asDict())
            if len(batch) >= batch_size:
                send(bulk_body(batch, index, doc_type))
                batch = []
        if batch:
            send(bulk_body(batch, index, doc_type))

    docs.foreachPartition(run)
