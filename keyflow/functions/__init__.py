"""Column expressions: Java text semantics, the reading parse rule, orderings."""

from keyflow.functions.text import (
    java_double_text,
    java_split,
    label_line,
    strip_one_cr,
    utf16_length,
)
from keyflow.functions.parse import parse_reading_columns
from keyflow.functions.order import (
    ARRIVAL_COLS,
    arrival_key,
    coldest_first_key,
    epoch_day,
    hottest_first_key,
)

__all__ = [
    "ARRIVAL_COLS",
    "arrival_key",
    "coldest_first_key",
    "epoch_day",
    "hottest_first_key",
    "java_double_text",
    "java_split",
    "label_line",
    "parse_reading_columns",
    "strip_one_cr",
    "utf16_length",
]
