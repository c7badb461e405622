"""The reading parse rule: ``id,timestamp,temperature`` text to a typed reading.

The rule is the one a JVM job applies with ``line.split(",")``,
``Long.valueOf`` and ``Double.valueOf``:

* split at ``,`` with Java's rule (trailing empty fields dropped); fields after
  the third are ignored, fewer than three is an error;
* the timestamp is an optional sign and ASCII digits that fit a 64-bit long
  (``Long.valueOf`` rejects spaces, ``.0`` and exponents);
* the temperature, after stripping characters up to U+0020 at both ends, is a
  Java floating-point literal: decimal or hexadecimal, ``NaN`` or
  ``[+-]Infinity``, with optional exponent and ``d/D/f/F`` suffix.

Spark's casts are more lenient (they accept ``' 12'`` as a long and ``inf`` as
a double), so each field is checked against the Java grammar first and only
then cast. Everything stays in built-in Column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import java_split

# Every pattern ends with \z, the absolute end of the text: $ would also
# match just before a final line terminator.

# Grammar of java.lang.Double.valueOf after trimming: sign, then NaN, Infinity,
# or a decimal / hexadecimal significand with optional exponent and suffix.
JAVA_DOUBLE_PATTERN = (
    r"^[+-]?(NaN|Infinity|("
    r"([0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?)"
    r"|(\.[0-9]+([eE][+-]?[0-9]+)?)"
    r"|((0[xX][0-9a-fA-F]+\.?|0[xX][0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)"
    r")[fFdD]?)\z"
)

# Grammar of java.lang.Long.valueOf: optional sign and ASCII digits.
JAVA_LONG_PATTERN = r"^[+-]?[0-9]+\z"

# Characters that java.lang.String.trim removes: U+0000 to U+0020.
JAVA_TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"

REASONS = ("null", "fields", "timestamp", "temperature")


def parse_reading_columns(df: DataFrame, text: Column, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``_text`` and the parse outcome ``reason, id, ts, temperature``.

    ``reason`` is null for a valid reading, otherwise the first failed check:
    ``null``, ``fields``, ``timestamp`` or ``temperature``; the typed fields
    are null unless the reading is valid.

    The rule is applied in stages, one projection each. Every stage
    references the previous one's results several times, and the optimizer
    keeps a projection separate rather than duplicate a costly expression
    into its readers, so each split and each pattern match runs once per row.
    """
    staged = df.select(*keep, text.alias("_text"))
    staged = staged.select("*", java_split(F.col("_text"), ",").alias("_fields"))
    staged = staged.select(
        *keep,
        "_text",
        F.size("_fields").alias("_n"),
        F.get("_fields", 0).alias("_f1"),
        F.get("_fields", 1).alias("_f2"),
        F.regexp_replace(F.get("_fields", 2), JAVA_TRIM_PATTERN, "").alias("_f3"),
    )
    f2, f3 = F.col("_f2"), F.col("_f3")
    staged = staged.select(
        *keep,
        "_text",
        "_n",
        "_f1",
        F.when(f2.rlike(JAVA_LONG_PATTERN), f2.try_cast("bigint")).alias("_ts"),
        F.when(f3.rlike(JAVA_DOUBLE_PATTERN), f3.try_cast("double")).alias("_temp"),
    )
    reason = (
        F.when(F.col("_text").isNull(), F.lit("null"))
        .when(F.col("_n") < 3, F.lit("fields"))
        .when(F.col("_ts").isNull(), F.lit("timestamp"))
        .when(F.col("_temp").isNull(), F.lit("temperature"))
    )
    staged = staged.select(*keep, "_text", "_f1", "_ts", "_temp", reason.alias("reason"))
    valid = F.col("reason").isNull()
    return staged.select(
        *keep,
        "_text",
        "reason",
        F.when(valid, F.col("_f1")).alias("id"),
        F.when(valid, F.col("_ts")).alias("ts"),
        F.when(valid, F.col("_temp")).alias("temperature"),
    )
