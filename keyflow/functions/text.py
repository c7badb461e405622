"""Text expressions that reproduce Java string semantics on the JVM side.

Readings and lines follow JVM text rules: ``String.split``, ``String.length``
and ``Double.toString``. Spark's built-ins differ in small ways (``split``
keeps trailing empty strings, ``length`` counts code points), so these helpers
restate the Java rules with built-in Column functions only, keeping the work
inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(text: Column | str, sep: str) -> Column:
    """``text.split(sep)`` with Java's rules for a one-character literal separator.

    Leading and inner empty strings stay, trailing empty strings are dropped,
    an empty input gives one empty string and an input of separators only
    gives an empty array. A null input gives null.
    """
    if len(sep) != 1:
        raise ValueError("java_split takes a single-character separator")
    s = _col(text)
    esc = re.escape(sep)
    stripped = F.regexp_replace(s, f"(?:{esc})+\\z", "")
    return (
        F.when(s == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, esc, -1))
    )


def utf16_length(text: Column | str) -> Column:
    """Number of UTF-16 code units, as Java's ``String.length()`` counts them.

    A character outside the Basic Multilingual Plane counts 2; carriage
    returns, byte-order marks and every other character count 1.
    """
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2).cast("int")


def java_double_text(value: Column | str) -> Column:
    """A double rendered as Java's ``Double.toString`` does.

    Spark's cast runs on the JVM and uses the same routine: at least one
    fraction digit (``30.0``), scientific form outside ``[1e-3, 1e7)``
    (``1.0E7``), and ``NaN``, ``Infinity``, ``-Infinity``, ``-0.0``.
    """
    return _col(value).cast("string")


def strip_one_cr(text: Column | str) -> Column:
    """Remove one trailing carriage return, if present, and nothing else."""
    return F.regexp_replace(_col(text), "\r\\z", "")


def label_line(label: str, text: Column | str) -> Column:
    """``label> text``, as a labelled print sink writes it; the bare text for an empty label."""
    if label == "":
        return _col(text)
    return F.concat(F.lit(f"{label}> "), _col(text))
