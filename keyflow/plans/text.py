"""Text jobs: word counts and line-level maps, by the single-separator split rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import java_split, utf16_length
from keyflow.operators import words
from keyflow.plans import inputs
from keyflow.sinks.text import labelled_lines, write_table, write_text
from keyflow.sources.landing import read_text_lines


def word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each distinct token over all text lines."""
    return words.word_counts_from_lines(inputs.prose(spark, data_dir))


def word_count_of_files(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each distinct token over all text files under ``folder``, large files included."""
    return words.word_counts_from_lines(read_text_lines(spark, folder))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``(word, 1)`` row per token, with its line and 1-based position."""
    return words.line_tokens(inputs.prose(spark, data_dir))


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token per text file."""
    return (
        inputs.prose(spark, data_dir)
        .select("file_path", F.explode(java_split("line", " ")).alias("word"))
        .groupBy("file_path", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def file_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The words that set each text file apart from the rest, best first."""
    return words.file_keywords(inputs.prose(spark, data_dir), k)


def line_length_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of every landed line in UTF-16 code units."""
    return inputs.landing(spark, data_dir).select("file_path", "line_no", utf16_length("line").alias("length"))


def line_field_flatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line split at commas, one row per field, verbatim."""
    return (
        inputs.landing(spark, data_dir)
        .select("file_path", "line_no", F.posexplode(java_split("line", ",")).alias("pos", "field"))
        .select("file_path", "line_no", (F.col("pos") + 1).cast("int").alias("field_pos"), "field")
    )


def sensor_prefix_filter(spark: SparkSession, data_dir: str, prefix: str = "sensor_1") -> DataFrame:
    """Landed lines starting with a plain-text prefix (case-sensitive, untrimmed)."""
    return inputs.landing(spark, data_dir).where(F.col("line").startswith(prefix)).select("file_path", "line_no", "line")


def labelled_text_output(spark: SparkSession, data_dir: str, label: str = "out") -> DataFrame:
    """Every text line prefixed with ``label> ``."""
    return labelled_lines(inputs.prose(spark, data_dir), label)


def running_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token occurrence, how often its word has occurred so far in (file, line, position) order."""
    return words.running_word_counts(words.line_tokens(inputs.prose(spark, data_dir)))


def run_word_count(spark: SparkSession, data_dir: str, out: str) -> None:
    write_table(word_count_batch(spark, data_dir), out)


def run_labelled_text(spark: SparkSession, data_dir: str, out: str, label: str = "out") -> None:
    write_text(labelled_text_output(spark, data_dir, label), out)
