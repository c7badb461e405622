"""Sharding through a fixed number of virtual slots.

A record belongs to a slot by the hash of its id, for ever. A small versioned
map assigns slots to shards by the bytes they hold. Adding a shard or evening
out sizes edits the map: only the slots that change shard move, and earlier
versions stay readable.

The slot table has ``n_slots`` rows whatever the data, so it is planned on the
driver; records themselves are only aggregated. Null ids hash by their text
instead, so that many of them do not meet in one slot. Repeated rows count
each time. An empty table gives a map of empty slots.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.texts import id_and_text

N_SLOTS = 4096
#: What a record takes beside its text: its id and its length.
RECORD_OVERHEAD = 16


def slotted_records(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n_slots: int = N_SLOTS
) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot`` per record; ``size`` is UTF-8 bytes plus the overhead."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text:"), F.md5("text")))
    return id_and_text(docs, id_col, text_col).select(
        "doc_id",
        (F.octet_length("text") + F.lit(RECORD_OVERHEAD)).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.pmod(F.xxhash64(key), F.lit(n_slots)).cast("int").alias("virtual_slot"),
    )


def slot_sizes(records: DataFrame, n_slots: int = N_SLOTS) -> list[tuple[int, int]]:
    """``(bytes, rows)`` of every slot, in slot order."""
    sizes = [(0, 0)] * n_slots
    for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect():
        sizes[r["virtual_slot"]] = (r["size"], r["n"])
    return sizes


def edit_map(shard_of: list[int | None], slot_bytes: list[int], n_shards: int) -> list[int]:
    """A slot-to-shard map with near-equal bytes that moves few slots of the given one.

    Every shard keeps slots, in slot order, up to the even share and gives the
    rest away; slots without a shard are given away too. What was given away
    goes, largest first, to the emptiest shard.
    """
    share = sum(slot_bytes) / n_shards
    load, new = [0] * n_shards, list(shard_of)
    moving = []
    for slot, shard in enumerate(shard_of):
        if shard is not None and shard < n_shards and load[shard] + slot_bytes[slot] <= share:
            load[shard] += slot_bytes[slot]
        else:
            moving.append(slot)
    emptiest = [(size, shard) for shard, size in enumerate(load)]
    heapq.heapify(emptiest)
    for slot in sorted(moving, key=lambda s: (-slot_bytes[s], s)):
        size, shard = heapq.heappop(emptiest)
        new[slot] = shard
        heapq.heappush(emptiest, (size + slot_bytes[slot], shard))
    return new


def save_map(spark: SparkSession, shard_of: list[int], folder: str, version: int) -> None:
    """Store a map version beside the earlier ones; an existing version is never overwritten."""
    rows = spark.createDataFrame(list(enumerate(shard_of)), "virtual_slot int, shard int")
    rows.coalesce(1).write.mode("error").parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> list[int]:
    rows = spark.read.parquet(f"{folder}/version={version}").collect()
    return [r["shard"] for r in sorted(rows, key=lambda r: r["virtual_slot"])]


def place_records(records: DataFrame, shard_of: list[int], sizes: list[tuple[int, int]]) -> DataFrame:
    """Adds ``shard`` and ``slot``, the record's place in its shard, counted from 0 without gaps.

    Places are counted inside each virtual slot and shifted by the rows of the
    shard's earlier slots, so no task orders a whole shard.
    """
    rows_before, filled = [], {}
    for virtual_slot, shard in enumerate(shard_of):
        rows_before.append((virtual_slot, shard, filled.get(shard, 0)))
        filled[shard] = filled.get(shard, 0) + sizes[virtual_slot][1]
    slots = records.sparkSession.createDataFrame(rows_before, "virtual_slot int, shard int, rows_before long")
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        records.withColumn("place", F.row_number().over(in_slot) - 1)
        .join(F.broadcast(slots), "virtual_slot")
        .withColumn("slot", F.col("rows_before") + F.col("place"))
        .drop("place", "rows_before")
    )
