"""The random walk on a stream: a running sum per sensor, kept in Spark's keyed state.

Within a micro-batch a sensor's steps come in several unordered pandas chunks,
so they are joined and sorted by tick first. The sum then goes on from the
stored state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def _rows(chunks: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frames = [c for c in chunks if len(c)]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(order, kind="stable").reset_index(drop=True)


WALK_OUT = "k long, tick long, start double, walk long"
WALK_STATE = "walk long"


def _walk(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = _rows(chunks, ["tick"])
    if rows.empty:
        return
    (walk,) = state.get if state.exists else (0,)
    sums = rows["step"].cumsum() + walk
    state.update((int(sums.iloc[-1]),))
    yield pd.DataFrame({"k": rows["k"], "tick": rows["tick"], "start": rows["start"], "walk": sums.astype("int64")})


def walk_state_fold(steps: DataFrame) -> DataFrame:
    """Running sum of integer steps per sensor ``k`` in tick order."""
    return steps.groupBy("k").applyInPandasWithState(_walk, WALK_OUT, WALK_STATE, "append", GroupStateTimeout.NoTimeout)
