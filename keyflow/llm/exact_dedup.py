"""Exact duplicates: equal texts after white-space normalisation.

Rows meet by a 128-bit content hash, and inside a hash the grouping compares
the text bytes, so two different texts that share a hash stay apart. Grouping
aggregates before the shuffle: a text that a third of all rows repeat sends one
row per map task. The per-document result then joins on hashes only, so each
text crosses the network once.

Defined cases: null texts equal the empty text. The smallest id of a group
stays; null ids count in ``group_size`` but sort after all others. Every row is
labelled: rows that repeat both id and text share their labels, and where no row
of a group has an id all are labelled as kept. ``drop_duplicates`` keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.texts import id_and_text, with_single_spaces


def label_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256``: one row per document, dropped ones too."""
    digest = F.coalesce(F.sha2("text", 256), F.lit(""))  # never null: spares the join a null filter that hashes again
    hashed = with_single_spaces(id_and_text(docs, id_col, text_col), "text").select(
        "doc_id", "text", F.md5("text").alias("content_hash"), digest.alias("text_sha256")
    )
    groups = (
        hashed.groupBy("content_hash", "text_sha256", "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .drop("text")
    )
    documents = hashed.select("doc_id", "content_hash", "text_sha256")
    return documents.join(groups, ["content_hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one per distinct text, that with the smallest id."""
    row = F.struct(*[docs[c] for c in docs.columns])
    keyed = with_single_spaces(docs.select(row.alias("row"), docs[id_col].alias("id"), docs[text_col].alias("text")), "text")
    first = keyed.groupBy(F.md5("text").alias("content_hash"), "text").agg(
        F.min_by("row", F.struct(F.col("id").isNull(), F.col("id"))).alias("row")
    )
    return first.select("row.*")


#: The labels as DuckDB SQL over a view ``documents`` with unique ids.
DUPLICATE_LABELS_SQL = r"""
WITH t AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY text) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY text) AS kept,
       sha256(text) AS text_sha256
FROM t
"""
