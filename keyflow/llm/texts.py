"""Shared column helpers for operators on documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: White space other than the space itself.
CONTROLS = "\t\n\v\f\r"


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text`` of ``docs``, with a null text as the empty string."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def id_field(docs: DataFrame, id_col: str = "doc_id") -> str:
    """``doc_id`` with the type that it has in ``docs``, for the schema of a result."""
    return f"doc_id {docs.schema[id_col].dataType.simpleString()}"


def with_single_spaces(df: DataFrame, column: str) -> DataFrame:
    """``df`` with every run of ASCII white space in ``column`` replaced by one space.

    Plain replacements are many times faster than a pattern, which therefore
    runs only on texts that hold two spaces in a row. The result is declared
    non-null, so joins on its hashes add no filter that would compute it again.
    """
    spaced = F.coalesce(F.col(column), F.lit(""))
    for control in CONTROLS:
        spaced = F.replace(spaced, F.lit(control), F.lit(" "))
    squeezed = F.when(F.contains(column, F.lit("  ")), F.regexp_replace(column, " {2,}", " ")).otherwise(F.col(column))
    return df.withColumn(column, spaced).withColumn(column, F.coalesce(squeezed, F.lit("")))
