"""Document boundaries and lengths in flat token files that have no index.

A flat file is one long run of token ids in which an end id follows each
document. The files are read in blocks. Each block is searched for end ids in
one vectorised step and keeps only their places. Running totals over the blocks
of a file, a prefix scan, then say where every block begins in its file and
where the document that it continues began, so that documents over any number
of blocks come out whole.

The scan works in two levels (see ``keyflow.operators.scan``), so no task
orders all blocks of a large file.

Defined cases: two end ids in a row enclose a document of no tokens. Tokens
after the last end id form a document that is not complete. Blocks may have any
length, also none; a null block has none. Blocks of one file need distinct
numbers that rise along the file.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.scan import running_aggregates
from keyflow.session import materialize

BLOCK_TOKENS = 1 << 16
SCAN_BLOCKS = 1024
#: Blocks that one task reads in a row.
RANGE_BLOCKS = 64


def read_token_blocks(spark: SparkSession, path: str, token_bytes: int = 4) -> DataFrame:
    """``file, block, tokens`` of the flat files in a folder, of any size.

    Spark lists the files without their content. Each task then reads only its
    own ranges, from any store that Arrow's file systems reach.
    """
    size = BLOCK_TOKENS * token_bytes
    files = spark.read.format("binaryFile").load(path).filter("length > 0").select(F.col("path").alias("file"), "length")
    ranges = files.select("file", "length", F.explode(F.expr(f"sequence(0L, (length - 1) div {size * RANGE_BLOCKS})")).alias("range"))
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, name = fs.FileSystem.from_uri(quote(row["file"], safe="/:@"))
                first = row["range"] * RANGE_BLOCKS
                with store.open_input_file(name) as file:
                    for block in range(first, min(first + RANGE_BLOCKS, -(-row["length"] // size))):
                        file.seek(block * size)
                        tokens = file.read(min(size, row["length"] - block * size))
                        yield pa.RecordBatch.from_pydict(
                            {"file": [row["file"]], "block": pa.array([block], pa.int64()), "tokens": pa.array([tokens], pa.binary())}
                        )

    return ranges.repartition(tasks).mapInArrow(read, "file string, block long, tokens binary")


def _end_places(blocks: DataFrame, end_id: int, token_bytes: int) -> DataFrame:
    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(t or b"", f"<u{token_bytes}") for t in batch.column("tokens").to_pylist()]
            columns = {
                "file": batch.column("file"),
                "block": batch.column("block"),
                "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                "ends": pa.array([np.flatnonzero(x == end_id) for x in ids], pa.list_(pa.int64())),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return blocks.select("file", "block", "tokens").mapInArrow(
        searched, "file string, block long, n_tokens long, ends array<long>"
    )


def count_tokens(blocks: DataFrame, end_id: int, token_bytes: int = 4) -> DataFrame:
    """``file, document, start, n_tokens, complete``: each document by its number in the file.

    ``blocks`` has ``file, block, tokens``, ids being little-endian integers.
    """
    found = materialize(_end_places(blocks, end_id, token_bytes))
    scan = {"keys": ["file"], "order": [F.col("block")], "chunk": F.floor(F.col("block") / SCAN_BLOCKS), "inclusive": False}
    totals = {"tokens_before": ("sum", F.col("n_tokens")), "ends_before": ("sum", F.size("ends").cast("long"))}
    placed = running_aggregates(found, aggs=totals, **scan).fillna(0, ["tokens_before", "ends_before"])
    ends = F.transform("ends", lambda e: e + F.col("tokens_before"))
    placed = materialize(placed.select("file", "block", "n_tokens", "tokens_before", "ends_before", ends.alias("ends")))
    opened = running_aggregates(placed, aggs={"last_end": ("max", F.array_max("ends"))}, **scan)
    starts = F.concat(F.array(F.coalesce(F.col("last_end") + 1, F.lit(0).cast("long"))), F.transform("ends", lambda e: e + 1))
    ended = opened.select("file", "ends_before", "ends", starts.alias("starts")).select(
        "file", "ends_before", "starts", F.posexplode("ends").alias("place", "end")
    )
    whole = ended.select(
        "file",
        (F.col("ends_before") + F.col("place")).alias("document"),
        F.get("starts", F.col("place")).alias("start"),
        (F.col("end") - F.get("starts", F.col("place"))).alias("n_tokens"),
        F.lit(True).alias("complete"),
    )
    rest = placed.groupBy("file").agg(
        F.sum(F.size("ends").cast("long")).alias("document"),
        F.coalesce(F.max(F.array_max("ends")) + 1, F.lit(0)).alias("start"),
        F.sum("n_tokens").alias("size"),
    )
    rest = rest.filter("size > start").select("file", "document", "start", F.expr("size - start"), F.lit(False))
    return whole.unionAll(rest)
