"""A sink of its own that shows each batch whole or not at all.

Every task writes one hidden file. When all have ended, their files are moved into
a hidden folder, and one rename makes it the folder ``batch=<n>``. So a task
that fails, or a batch that does, leaves no row a reader could find, and a
batch whose folder is there already is not written again.

The target is a plain partitioned Parquet table. It has to lie where renaming
a folder is one step, as on HDFS or a shared disk, and only one job may write it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceStreamArrowWriter, WriterCommitMessage

from keyflow.sources.numbered_lines import file_place

SINK = "whole_batches"


@dataclass
class StagedFile(WriterCommitMessage):
    """The hidden file of one task; none if the task had no rows."""

    name: str | None


class Target:
    """The folder of a table, with the steps that bring a batch into it."""

    def __init__(self, path: str) -> None:
        self.path = path

    def stage(self, rows: Iterator[pa.RecordBatch]) -> StagedFile:
        """Writes a task's rows to a file of its own that no reader sees."""
        first = next(rows, None)
        if first is None:
            return StagedFile(None)
        store, root = file_place(self.path)
        store.create_dir(f"{root}/_staged")
        name = f"{root}/_staged/{uuid.uuid4().hex}.parquet"
        try:
            with store.open_output_stream(name) as out, pq.ParquetWriter(out, first.schema) as file:
                file.write_batch(first)
                for batch in rows:
                    file.write_batch(batch)
        except BaseException:
            store.delete_file(name)
            raise
        return StagedFile(name)

    def publish(self, files: list[StagedFile | None], number: int) -> None:
        """Shows the files as batch ``number``, or drops them if that batch is there already."""
        store, root = file_place(self.path)
        place = f"{root}/batch={number}"
        if store.get_file_info(place).type != fs.FileType.NotFound:
            self.discard(files)
            return
        whole = f"{root}/_staged/{uuid.uuid4().hex}"
        store.create_dir(whole)
        for file in files:
            if file and file.name:
                store.move(file.name, f"{whole}/{file.name.rsplit('/', 1)[1]}")
        store.move(whole, place)

    def discard(self, files: list[StagedFile | None]) -> None:
        """Removes files that tasks of this batch have just written."""
        store, _ = file_place(self.path)
        for file in files:
            if file and file.name:
                store.delete_file(file.name)


class TableWriter(DataSourceArrowWriter):
    """Writes a table as the batch that the option ``batch`` numbers."""

    def __init__(self, options: dict) -> None:
        self.target, self.number = Target(options["path"]), int(options["batch"])

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedFile:
        return self.target.stage(iterator)

    def commit(self, messages: list[StagedFile | None]) -> None:
        self.target.publish(messages, self.number)

    def abort(self, messages: list[StagedFile | None]) -> None:
        self.target.discard(messages)


class StreamWriter(DataSourceStreamArrowWriter):
    """Writes each micro-batch of a stream under its own number."""

    def __init__(self, options: dict) -> None:
        self.target = Target(options["path"])

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedFile:
        return self.target.stage(iterator)

    def commit(self, messages: list[StagedFile | None], batchId: int) -> None:
        self.target.publish(messages, batchId)

    def abort(self, messages: list[StagedFile | None], batchId: int) -> None:
        self.target.discard(messages)


class WholeBatches(DataSource):
    """Options: ``path`` and, for a table, ``batch``."""

    @classmethod
    def name(cls) -> str:
        return SINK

    def writer(self, schema: object, overwrite: bool) -> TableWriter:
        return TableWriter(self.options)

    def streamWriter(self, schema: object, overwrite: bool) -> StreamWriter:
        return StreamWriter(self.options)


def deliver(rows: DataFrame, path: str, number: int) -> None:
    """Brings ``rows`` to the target as batch ``number``. If it holds that batch, nothing changes."""
    rows.sparkSession.dataSource.register(WholeBatches)
    rows.write.format(SINK).mode("append").option("batch", number).save(path)


def delivered(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a reader finds: the columns of ``schema`` and ``batch``."""
    return spark.read.schema(f"{schema}, batch bigint").parquet(path)
