"""Lines of one text file of any size, read by many tasks at once and numbered.

``LineSource`` is a data source of its own: each task reads a range of bytes
and gives the lines that begin in it. A line's number is its place in the range plus the
lines of all ranges before. Only the counts of the ranges are added up for that; the lines stay
where they were read.

As a stream the file may grow. Lines count as soon as their line feed is there.
Offsets are bytes, so a stopped job goes on at the next line.

Only a line feed ends a line. Bytes that aren't UTF-8 become replacement characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from keyflow.operators.scan import running_aggregates
from keyflow.streaming.runner import drain_each_batch

SOURCE = "numbered_lines"
RANGE_BYTES = 1 << 24
#: Bytes read at once beyond a range, for the rest of its last line.
REST = 1 << 16
LINE_SCHEMA = "range bigint, place bigint, byte_offset bigint, line string"


def file_place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the name of the file there."""
    return fs.FileSystem.from_uri(quote(path, safe="/:@") if ":" in path else f"file://{quote(path)}")


class ByteRange(InputPartition):
    def __init__(self, start: int, end: int) -> None:
        super().__init__((start, end))
        self.start, self.end = start, end


class FileRanges:
    """A file, and the lines that begin in a range of its bytes."""

    def __init__(self, options: dict) -> None:
        self.path, self.range_bytes = options["path"], int(options.get("rangeBytes", RANGE_BYTES))

    def size(self) -> int:
        store, name = file_place(self.path)
        return store.get_file_info(name).size

    def ranges(self, start: int, end: int) -> list[ByteRange]:
        cuts = [*range(start, end, self.range_bytes), end]
        return [ByteRange(a, b) for a, b in zip(cuts, cuts[1:])]

    def read(self, part: ByteRange) -> Iterator[pa.RecordBatch]:
        store, name = file_place(self.path)
        with store.open_input_file(name) as file:
            start = part.start
            if start:  # the line before begins in an earlier range, and may end anywhere
                file.seek(start - 1)
                while (block := file.read(REST)) and b"\n" not in block:
                    start += len(block)
                if not block:
                    return
                start += block.index(b"\n")
            if start >= part.end:
                return
            file.seek(start)
            data = [file.read(part.end - start)]
            while data[-1] and not data[-1].endswith(b"\n"):
                rest = file.read(REST)
                data.append(rest[: rest.find(b"\n") + 1] or rest)
        lines = b"".join(data).split(b"\n")
        if not lines[-1]:  # nothing follows the last line feed
            lines.pop()
        ends = np.cumsum([len(line) + 1 for line in lines])
        columns = [
            pa.array(np.full(len(lines), part.start, np.int64)),
            pa.array(np.arange(len(lines))),
            pa.array(start + np.append(0, ends[:-1])),
            pa.array([line.decode("utf-8", "replace") for line in lines], pa.string()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["range", "place", "byte_offset", "line"])


class LineReader(FileRanges, DataSourceReader):
    def partitions(self) -> list[ByteRange]:
        return self.ranges(0, self.size())


class LineStreamReader(FileRanges, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"bytes": 0}

    def latestOffset(self) -> dict:
        """The end of the last whole line."""
        store, name = file_place(self.path)
        end = self.size()
        with store.open_input_file(name) as file:
            while end:
                start = max(0, end - REST)
                file.seek(start)
                found = file.read(end - start).rfind(b"\n")
                if found >= 0:
                    return {"bytes": start + found + 1}
                end = start
        return {"bytes": 0}

    def partitions(self, start: dict, end: dict) -> list[ByteRange]:
        return self.ranges(start["bytes"], end["bytes"])

    def commit(self, end: dict) -> None:
        """Nothing to let go of: the file keeps its lines."""


class LineSource(DataSource):
    """Options: ``path`` and, if wanted, ``rangeBytes``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE

    def schema(self) -> str:
        return LINE_SCHEMA

    def reader(self, schema: object) -> LineReader:
        return LineReader(self.options)

    def streamReader(self, schema: object) -> LineStreamReader:
        return LineStreamReader(self.options)


def number_lines(lines: DataFrame, earlier: int = 0) -> DataFrame:
    """``line_no, byte_offset, line`` from the source's rows, counting on from ``earlier`` lines."""
    counts = lines.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    order = {"keys": [], "order": [F.col("range")], "chunk": F.floor(F.col("range") / (1 << 34)), "inclusive": False}
    before = running_aggregates(counts, aggs={"before": ("sum", F.col("n"))}, **order).select("range", "before")
    number = F.coalesce("before", F.lit(0)) + F.col("place") + 1 + earlier
    return lines.join(F.broadcast(before), "range").select(number.alias("line_no"), "byte_offset", "line")


def read_numbered_lines(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every line of a file with its number from 1 and the place of its first byte."""
    spark.dataSource.register(LineSource)
    return number_lines(spark.read.format(SOURCE).option("rangeBytes", range_bytes).load(path))


def drain_numbered_lines(spark: SparkSession, path: str, base: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The same from a stream over a growing file. Called again with the same ``base`` it goes on after the last line."""
    spark.dataSource.register(LineSource)

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = spark.read.parquet(f"{base}/lines/batch={batch_id - 1}").agg(F.max("line_no")).first()[0] if batch_id else 0
        number_lines(batch, earlier).write.mode("overwrite").parquet(f"{base}/lines/batch={batch_id}")

    stream = spark.readStream.format(SOURCE).option("rangeBytes", range_bytes).load(path)
    drain_each_batch(stream, handle, f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/lines").drop("batch")
