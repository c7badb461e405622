"""Word counting with the single-space split rule of ``String.split(" ")``.

Tokens keep case, punctuation and Unicode form; an empty line is the one word
``""`` and a line of spaces has no words. Counting is a grouped count, whose
partial aggregation collapses frequent words before the shuffle. The running
count per word uses the chunked scan with the file as chunk (numbered by a
global sort of the paths), so a frequent word is spread over as many tasks as
files hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.text import java_split
from keyflow.operators.scan import running_aggregates, sorted_index
from keyflow.session import materialize, stored


def line_tokens(lines: DataFrame) -> DataFrame:
    """``file_path, line_no, token_pos, word, n``: one row per token, ``n`` = 1."""
    return lines.select(
        "file_path",
        "line_no",
        F.posexplode(java_split("line", " ")).alias("pos", "word"),
    ).select(
        "file_path",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("token_pos"),
        "word",
        F.lit(1).cast("int").alias("n"),
    )


def word_counts(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_counts_per_file(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("file_path", "word").agg(F.count(F.lit(1)).alias("count"))


def running_word_counts(tokens: DataFrame) -> DataFrame:
    """Per token occurrence, the count of the word so far in ``(file_path, line_no, token_pos)`` order."""
    # The file numbers come from a sort and must not change if a task is
    # retried, so the small file table is checkpointed once and reused.
    files = materialize(sorted_index(tokens, "file_path", "_file_idx"))
    out = running_aggregates(
        tokens.join(files, "file_path"),
        ["word"],
        [F.col("line_no"), F.col("token_pos")],
        F.col("_file_idx"),
        {"count": ("count", F.lit(1))},
    )
    return out.select("file_path", "line_no", "token_pos", "word", F.col("count").cast("bigint").alias("count"))


def word_counts_from_lines(lines: DataFrame) -> DataFrame:
    """Word counts straight from lines: the token rows never need their positions."""
    return lines.select(F.explode(java_split("line", " ")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )


#: A word is common if it stands for more than one in so many (file, word) pairs. So there are fewer common words than this.
COMMON = 10_000


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """``file_path, rank, word, count, score``: the ``k`` words that set each file apart from the others.

    The score is the word's count in the file times ln(files / files with the word).

    A word that most files hold would bring all its rows to one task if they
    were joined by word. The few common words are sent to every task instead.
    Spark cuts each task's rows to the best ``k`` of a file before it brings them together.
    """
    files = lines.select("file_path").distinct().count()
    tokens = lines.select("file_path", F.explode(java_split("line", " ")).alias("word"))
    counts = stored(word_counts_per_file(tokens), "words_per_file")
    holders = stored(counts.groupBy("word").agg(F.count(F.lit(1)).alias("files")), "files_per_word")
    is_common = F.col("files") * COMMON > counts.count()
    common, others = holders.where(is_common), holders.where(~is_common)
    marked = counts.join(F.broadcast(common), "word", "left")
    scored = marked.where("files IS NOT NULL").unionByName(
        marked.where("files IS NULL").drop("files").join(others, "word")
    )
    score = F.round(F.col("count") * F.log(F.lit(files) / F.col("files")), 6)
    best = Window.partitionBy("file_path").orderBy(F.desc("score"), "word")
    return (
        scored.withColumn("score", score)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("file_path", "rank", "word", "count", "score")
    )
