"""The user's own Python steps over each sensor's readings, one reading after another.

For rules whose partial results can't be merged, such as a comparison with the
last reading that was kept. Each sensor's readings are sorted and pass through
one task in order. The task holds one batch of rows and what the rule itself
remembers, never a whole sensor. A sensor can't be split, as each of its steps needs the one
before; rules that can be merged should use ``keyflow.operators.rolling.rolling_fold``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from keyflow.functions.order import ARRIVAL_COLS

READING = ["kafka_partition", "kafka_offset", "id", "ts", "temperature"]
READING_SCHEMA = "kafka_partition int, kafka_offset bigint, id string, ts bigint, temperature double"


class Rule(Protocol):
    """What happens with the readings of one sensor. Readings and rows are dictionaries by column name."""

    def add(self, reading: dict) -> Iterable[dict]:
        """The rows that a reading gives rise to."""

    def end(self) -> Iterable[dict]:
        """The rows that are left after the last reading."""


def apply_rule(readings: DataFrame, rule: Callable[[], Rule], schema: str, order: Sequence[str] = ARRIVAL_COLS) -> DataFrame:
    """The rows of a new ``rule()`` for each sensor, which gets the sensor's readings in ``order``."""
    columns = readings.sparkSession.createDataFrame([], schema).schema
    arrow_schema = to_arrow_schema(columns)

    def stepped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sensor, current = None, None
        for batch in batches:
            rows = []
            for reading in batch.to_pylist():
                if current is None or reading["id"] != sensor:
                    rows += current.end() if current else ()
                    sensor, current = reading["id"], rule()
                rows += current.add(reading)
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)
        if current:
            yield pa.RecordBatch.from_pylist(list(current.end()), arrow_schema)

    ordered = readings.repartition("id").sortWithinPartitions("id", *order)
    return ordered.select(*READING).mapInArrow(stepped, columns)


class ChangesOnly:
    """Keeps a reading if its temperature moved by more than ``band`` since the last one kept.

    Each kept reading counts itself and those dropped after it, as ``readings``.
    """

    def __init__(self, band: float = 1.0) -> None:
        self.band = band
        self.kept: dict | None = None

    def add(self, reading: dict) -> Iterable[dict]:
        if self.kept is not None:
            new, old = reading["temperature"], self.kept["temperature"]
            if not (abs(new - old) > self.band or math.isnan(new) != math.isnan(old)):
                self.kept["readings"] += 1
                return ()
        done = self.end()
        self.kept = {**reading, "readings": 1}
        return done

    def end(self) -> Iterable[dict]:
        return () if self.kept is None else (self.kept,)


class ByQuality:
    """Sends readings without a finite temperature, those behind an earlier one, and all others to outputs of their own."""

    def __init__(self) -> None:
        self.newest: int | None = None

    def add(self, reading: dict) -> Iterable[dict]:
        outputs = [] if math.isfinite(reading["temperature"]) else ["not_finite"]
        if self.newest is not None and reading["ts"] < self.newest:
            outputs.append("backwards")
        else:
            self.newest = reading["ts"]
        return [{**reading, "output": output} for output in outputs or ["clean"]]

    def end(self) -> Iterable[dict]:
        return ()
