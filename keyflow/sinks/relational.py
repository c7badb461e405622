"""Relational upsert sink: each sensor's latest temperature merged into a table.

The table has no declared key. An upsert updates every row of an id that has
new readings and inserts one row for an id not yet present; other rows, null
temperatures included, stay as they are.

``upserted_table`` states the resulting table as a DataFrame (the expected
content, and what a rewrite of the whole table would write). ``merge_batch``
performs the upsert on a live database: the latest value per id is written to
a staging table by every task in parallel, and one transaction then updates
and inserts from it with plain SQL that relational databases share. Replaying
a batch stages the same rows and merges them to the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.streaming.carried import merge_latest


def upserted_table(existing: DataFrame, latest: DataFrame, key: str = "id", value: str = "temp") -> DataFrame:
    """The table after upserting ``latest`` (``id, temperature``) into ``existing`` (``id, temp``)."""
    new = latest.select(key, F.struct("temperature").alias("_new"))
    temperature = F.when(F.col("_new").isNotNull(), F.col("_new.temperature")).otherwise(F.col(value))
    return existing.join(new, key, "full").select(key, temperature.cast("double").alias(value))


def audit_table(existing: DataFrame, latest: DataFrame) -> DataFrame:
    """How the stored temperatures of each id (``id, temp``) compare with its latest reading (``id, temperature``).

    An id is ``missing`` from the table, ``unreported`` by any reading,
    ``current`` if all its rows hold the latest temperature, or ``stale``.
    """
    stored = existing.groupBy("id").agg(
        F.count(F.lit(1)).alias("table_rows"),
        (F.count("temp") == F.count(F.lit(1))).alias("filled"),
        F.min("temp").alias("lowest"),
        F.max("temp").alias("highest"),
    )
    reported = latest.select("id", F.col("temperature").alias("latest_temperature"), F.lit(True).alias("reported"))
    latest_everywhere = F.col("filled") & (F.col("lowest") == F.col("latest_temperature")) & (F.col("highest") == F.col("latest_temperature"))
    status = (
        F.when(F.col("table_rows").isNull(), "missing")
        .when(F.col("reported").isNull(), "unreported")
        .when(latest_everywhere, "current")
        .otherwise("stale")
    )
    return stored.join(reported, "id", "full").select(
        "id", F.coalesce("table_rows", F.lit(0)).alias("table_rows"), "latest_temperature", status.alias("status")
    )


def merge_statements(table: str, staging: str, key: str = "id", value: str = "temp") -> list[str]:
    """Update-then-insert from a staging table, as two statements of one transaction.

    A task that is repeated after its commit stages its rows twice, so both
    statements take one value per key.
    """
    return [
        f"UPDATE {table} SET {value} = (SELECT MAX(s.{value}) FROM {staging} s WHERE s.{key} = {table}.{key}) "
        f"WHERE {key} IN (SELECT {key} FROM {staging})",
        f"INSERT INTO {table} ({key}, {value}) SELECT s.{key}, MAX(s.{value}) FROM {staging} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{key} = s.{key}) GROUP BY s.{key}",
    ]


def merge_batch(
    latest: DataFrame,
    connect: Callable[[], object],
    table: str,
    staging: str,
    key: str = "id",
    value: str = "temp",
    batch_size: int = 1000,
) -> None:
    """Upsert ``latest`` (one row per id: ``id, temperature``) into ``table``.

    ``connect()`` returns a DB-API connection (``qmark`` parameters). Every
    task stages its rows with ``executemany``; the driver then runs the
    update and insert in one transaction and empties the staging table.
    """
    conn = connect()
    try:
        cur = conn.cursor()
        cur.execute(f"CREATE TABLE IF NOT EXISTS {staging} ({key} VARCHAR(255), {value} DOUBLE PRECISION)")
        cur.execute(f"DELETE FROM {staging}")
        conn.commit()
    finally:
        conn.close()

    insert = f"INSERT INTO {staging} ({key}, {value}) VALUES (?, ?)"

    def stage(rows: Iterable) -> None:
        c = connect()
        try:
            cur = c.cursor()
            batch = []
            for row in rows:
                batch.append((row[key], row["temperature"]))
                if len(batch) >= batch_size:
                    cur.executemany(insert, batch)
                    batch = []
            if batch:
                cur.executemany(insert, batch)
            c.commit()
        finally:
            c.close()

    latest.select(key, "temperature").foreachPartition(stage)

    conn = connect()
    try:
        cur = conn.cursor()
        for statement in merge_statements(table, staging, key, value):
            cur.execute(statement)
        cur.execute(f"DELETE FROM {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def merge_with_spark_jdbc(latest: DataFrame, url: str, table: str, staging: str, properties: dict, connect: Callable[[], object]) -> None:
    """The same upsert with Spark's JDBC writer staging the rows (driver jar on the classpath)."""
    latest.select("id", F.col("temperature").alias("temp")).write.jdbc(url, staging, mode="overwrite", properties=properties)
    conn = connect()
    try:
        cur = conn.cursor()
        for statement in merge_statements(table, staging):
            cur.execute(statement)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def upsert_stream(
    readings: DataFrame,
    connect: Callable[[], object],
    table: str,
    staging: str,
    base: str,
    available_now: bool = False,
):
    """Merge the latest temperature of every sensor into ``table`` after each micro-batch, in one transaction.

    The last arrival per id wins, within a batch and across batches. A replayed
    batch merges the same values again and leaves the table unchanged. Progress
    and the latest readings are kept under ``base``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(merge_latest(batch, batch_id, f"{base}/latest"), connect, table, staging)

    writer = readings.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(handle)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
