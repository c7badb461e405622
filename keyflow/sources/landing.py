"""Text files in a folder: one row per line with its file path and line number.

``read_landing_folder`` reads real CSV files. Each file is read whole
(``wholetext``), split at ``\\n`` and numbered with ``posexplode``, because the
line-oriented text source cannot number lines. Landing files are small drops,
so one file per row is safe; the split is distributed over files. The stream
form records processed files in its checkpoint, so a restart neither skips nor
repeats a file, and a file landed again under another path is a new file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import strip_one_cr

LINE_COLUMNS = ("file_path", "line_no", "line", "file_mtime")


def _file_lines(files: DataFrame) -> DataFrame:
    content = F.col("value")
    # A final newline ends the last line rather than starting an empty one.
    body = F.regexp_replace(content, "\n\\z", "")
    lines = F.when(content == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    return files.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        F.posexplode(lines).alias("pos", "line"),
    ).select(
        "file_path",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        "line",
        "file_mtime",
    )


def read_text_folder(
    spark: SparkSession, folder: str, streaming: bool = False, glob: str = "*", max_files_per_trigger: int | None = None
) -> DataFrame:
    """``file_path, line_no, line, file_mtime`` for every line of every file under ``folder``.

    Blank lines are rows too. A file is one row until it is split into lines;
    ``read_text_lines`` suits files too large for that. As a stream, each new file is taken once; the
    checkpoint of the query that reads it records which files were taken.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    reader = reader.option("pathGlobFilter", glob)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _file_lines(reader.load(folder))


def read_text_lines(spark: SparkSession, folder: str, streaming: bool = False, glob: str = "*") -> DataFrame:
    """``file_path, line`` for every line of every file under ``folder``, without line numbers.

    Files are read in splits, so a file of any size spreads over the tasks.
    """
    reader = (spark.readStream if streaming else spark.read).format("text").option("lineSep", "\n")
    lines = reader.option("recursiveFileLookup", True).option("pathGlobFilter", glob).load(folder)
    return lines.select(F.col("_metadata.file_path").alias("file_path"), strip_one_cr("value").alias("line"))


def read_landing_folder(spark: SparkSession, folder: str, streaming: bool = False, glob: str = "*.csv") -> DataFrame:
    """Lines of every landed reading file under ``folder`` (recursively), as landed, with no parsing."""
    return read_text_folder(spark, folder, streaming, glob)


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """A newline-delimited text stream from a socket, as ``value`` (for trying jobs by hand).

    The socket source keeps no offsets and cannot replay after a failure; use
    a landing folder or a topic for jobs that must survive restarts.
    """
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def landed_lines(lines: DataFrame) -> DataFrame:
    """Normalise lines as read: one row per (file_path, line_no), one trailing CR removed."""
    out = lines.select(
        "file_path",
        "line_no",
        strip_one_cr("line").alias("line"),
        "file_mtime",
    )
    if lines.isStreaming:
        return out
    return out.dropDuplicates(["file_path", "line_no"])
