"""Parsing messages and landed lines into typed readings, with a quarantine.

One projection parses every row; valid rows and rejects are the rows of it
whose ``reason`` is null or not (selected by ``rows_where``), so the two
outputs partition the input exactly (no row in both, none in neither). ``event_time`` is ``ts`` seconds after the epoch; a ``ts`` too large
for a timestamp gives a null ``event_time`` rather than failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.order import epoch_day
from keyflow.functions.parse import parse_reading_columns
from keyflow.functions.text import strip_one_cr
from keyflow.sources.feed import feed_messages

READING_COLUMNS = ("kafka_partition", "kafka_offset", "broker_ts", "id", "ts", "temperature", "event_time")
FILE_READING_COLUMNS = ("file_path", "line_no", "id", "ts", "temperature", "event_time")


def event_time_of(ts: Column) -> Column:
    return F.timestamp_micros(F.try_multiply(ts, F.lit(1_000_000)))


def parse_feed(messages: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Every message with its parse outcome (``reason`` null when valid), and the columns named in ``also``."""
    p = parse_reading_columns(messages, F.col("payload"), ["kafka_partition", "kafka_offset", "broker_ts", *also])
    return p.select(
        "kafka_partition",
        "kafka_offset",
        "broker_ts",
        F.col("_text").alias("payload"),
        "reason",
        "id",
        "ts",
        "temperature",
        event_time_of(F.col("ts")).alias("event_time"),
        *also,
    )


PARSE_INPUT = ("kafka_partition", "kafka_offset", "broker_ts", "payload")
REJECT_COLUMNS = ("kafka_partition", "kafka_offset", "broker_ts", "payload", "reason")


def rows_where(df: DataFrame, condition: Column, columns) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, projected to ``columns``.

    Written as a generator (``inline`` of a zero- or one-element array)
    rather than a filter: the optimizer pushes a filter below the staged
    parse projections by substituting their expressions into the condition,
    which would run the whole parse a second time inside the filter.
    """
    row = F.array(F.struct(*[F.col(c) for c in columns]))
    return df.select(F.inline(F.when(condition, row)))


def feed_readings(feed: DataFrame, dedup: bool = True) -> DataFrame:
    """Valid readings of the topic, one per message unless ``dedup`` is off."""
    messages = feed_messages(feed, columns=PARSE_INPUT) if dedup else feed.select(*PARSE_INPUT)
    return rows_where(parse_feed(messages), F.col("reason").isNull(), READING_COLUMNS)


def feed_rejects(feed: DataFrame, dedup: bool = True) -> DataFrame:
    """Quarantine of the topic parse: each invalid message with its first failed check."""
    messages = feed_messages(feed, columns=PARSE_INPUT) if dedup else feed.select(*PARSE_INPUT)
    return rows_where(parse_feed(messages), F.col("reason").isNotNull(), REJECT_COLUMNS)


def parse_lines(lines: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Every landed line with its parse outcome, and the columns named in ``also``; one trailing CR is removed first."""
    p = parse_reading_columns(lines, strip_one_cr("line"), ["file_path", "line_no", *also])
    return p.select(
        "file_path",
        "line_no",
        F.col("_text").alias("line"),
        "reason",
        "id",
        "ts",
        "temperature",
        event_time_of(F.col("ts")).alias("event_time"),
        *also,
    )


def line_readings(lines: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    return rows_where(parse_lines(lines, also), F.col("reason").isNull(), (*FILE_READING_COLUMNS, *also))


def line_rejects(lines: DataFrame) -> DataFrame:
    return rows_where(parse_lines(lines), F.col("reason").isNotNull(), ("file_path", "line_no", "line", "reason"))


def strict_line_readings(lines: DataFrame) -> DataFrame:
    """Readings of landed lines, where any invalid line fails the whole job.

    The check is part of the plan (``raise_error``), so it runs on the
    executors over every line and the error names the file and line. A failed
    task aborts the write job, and the output committer publishes nothing.
    """
    p = parse_lines(lines)
    guard = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(
            F.concat(
                F.lit("invalid reading line "),
                F.col("file_path"),
                F.lit(":"),
                F.col("line_no").cast("string"),
                F.lit(" ("),
                F.col("reason"),
                F.lit(")"),
            )
        ),
    )
    # The guard is the row selector, not a projected column, so column
    # pruning can never remove it: counting the output still checks every line.
    return rows_where(p, F.coalesce(guard.cast("boolean"), F.lit(True)), FILE_READING_COLUMNS)


def with_event_date(readings: DataFrame, column: str = "event_date") -> DataFrame:
    """Add the UTC date of ``ts``, the partition column of reading tables."""
    return readings.withColumn(column, epoch_day(F.col("ts")))
