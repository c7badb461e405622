"""Text outputs: labelled lines and reading tables in folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import label_line


def labelled_lines(lines: DataFrame, label: str = "out", text_col: str = "line") -> DataFrame:
    """``file_path, line_no, text``: each line as ``label> line`` (the bare line for an empty label)."""
    return lines.select("file_path", "line_no", label_line(label, text_col).alias("text"))


def write_text(df: DataFrame, path: str, text_col: str = "text", mode: str = "overwrite") -> None:
    """One output line per row, written by every task in parallel."""
    df.select(F.col(text_col).alias("value")).write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """A Parquet table, optionally partitioned by columns (one folder per value)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_one_file(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Exactly one Parquet file: one partition, so one writer task."""
    df.repartition(1).write.mode(mode).parquet(path)


def write_text_stream(lines: DataFrame, path: str, checkpoint: str, label: str = "out", available_now: bool = True):
    """Labelled lines of a line stream (``file_path, line_no, line``) into a text folder, exactly once.

    The file sink records the files of each committed batch in its own log,
    so a restart from ``checkpoint`` neither loses nor repeats a line.
    """
    writer = (
        labelled_lines(lines, label)
        .select(F.col("text").alias("value"))
        .writeStream.format("text")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def print_to_console(stream: DataFrame, label: str = "", text_col: str = "value"):
    """Print a stream's rows to the driver's console, prefixed ``label> `` when a label is given; for debugging."""
    return stream.select(label_line(label, text_col).alias("value")).writeStream.format("console").option(
        "truncate", False
    ).start()
