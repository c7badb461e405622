"""Key-value hash sink: each sensor's latest temperature as one hash field.

Writing every reading in arrival order leaves the last-arriving value per
field. The payload applies that rule first (one row per sensor), so parallel
tasks never race on a field, and writing it again gives the same hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import java_double_text
from keyflow.operators.rolling import latest_per_sensor


def hash_fields(readings: DataFrame, hash_name: str = "senor_temp") -> DataFrame:
    """``hash_key, field, value``: one field per sensor holding its last-arriving temperature as text."""
    latest = latest_per_sensor(readings)
    return latest.select(
        F.lit(hash_name).alias("hash_key"),
        F.col("id").alias("field"),
        java_double_text("temperature").alias("value"),
    )


def write_hash(fields: DataFrame, client_factory: Callable[[], object], batch_size: int = 500) -> None:
    """Send ``HSET hash_key field value`` from every task, pipelined in batches.

    ``client_factory()`` returns a client with ``pipeline()``, whose pipeline
    has ``hset(key, field, value)`` and ``execute()`` (the shape of the common
    Redis clients). HSET overwrites, so a retried task or batch changes nothing.
    """

    def send(rows: Iterable) -> None:
        client = client_factory()
        try:
            pipe = client.pipeline()
            pending = 0
            for row in rows:
                pipe.hset(row["hash_key"], row["field"], row["value"])
                pending += 1
                if pending >= batch_size:
                    pipe.execute()
                    pending = 0
            if pending:
                pipe.execute()
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    fields.foreachPartition(send)
