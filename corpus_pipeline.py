"""A raw document table turned into packed training sequences, in stages that are each written as a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import exact_dedup, near_dedup, packing, personal_data, quality_rules
from keyflow.llm.queries import SEQUENCE_LENGTH, vocabulary
from keyflow.session import job_folder
from keyflow.sources.tables import read_table


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failed lines."""
    return with_length(quality_rules.clean_documents(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate component."""
    return near_dedup.drop_near_duplicates(docs, shingle=3, distance=2)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return with_length(personal_data.redact(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document's pieces, with their places in training sequences."""
    return packing.pack(packing.token_pieces(docs, vocabulary(), SEQUENCE_LENGTH), SEQUENCE_LENGTH)


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is such a column, counted again."""
    return docs.withColumns({"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {})


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", clean),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the stages to the documents of a data folder, each to what the one before has written."""
    docs = read_table(spark, data_dir, "documents")
    folder = job_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
