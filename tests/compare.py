"""Comparing a Spark result with a DuckDB result as multisets of rows.

Timestamps are compared as UTC epoch microseconds, dates as ISO text, and
doubles with a small relative tolerance (NaN equals NaN), since the two
engines may add the same numbers in a different order.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = ("sensor_feed", "landing_lines", "prose_lines", "sensor_temp")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.value // 1000)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return int(dt.datetime(v.year, v.month, v.day, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    return v


def normalise(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    df = df[columns].copy()
    for c in columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is None:
                s = s.dt.tz_localize("UTC")
            micros = s.dt.tz_convert("UTC").dt.as_unit("us").astype("int64")
            df[c] = pd.Series([int(m) if ok else None for m, ok in zip(micros, s.notna())], index=df.index, dtype=object)
        else:
            df[c] = s.astype(object).map(_norm_value)
    return df


def _key_value(v):
    if v is None or v is pd.NA or (isinstance(v, float) and np.isnan(v)):
        return ""
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        v = int(v)
    if isinstance(v, float):
        return f"f{v:.9g}"
    if isinstance(v, int):
        return f"i{v:+021d}"
    return f"s{v}"


def _sort_key(df: pd.DataFrame) -> pd.DataFrame:
    key = pd.DataFrame(index=df.index)
    for c in df.columns:
        key[c] = df[c].map(_key_value)
    return key


def same_rows(spark_df: pd.DataFrame, ref_df: pd.DataFrame, columns: list[str]) -> str | None:
    """None when equal as multisets; otherwise a short description of the first difference."""
    a = normalise(spark_df, columns)
    b = normalise(ref_df, columns)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    if len(a) == 0:
        return None
    order_a = _sort_key(a).astype(str).agg("|".join, axis=1).sort_values(kind="stable").index
    order_b = _sort_key(b).astype(str).agg("|".join, axis=1).sort_values(kind="stable").index
    a = a.loc[order_a].reset_index(drop=True)
    b = b.loc[order_b].reset_index(drop=True)
    for c in columns:
        for i, (x, y) in enumerate(zip(a[c].tolist(), b[c].tolist())):
            x_missing = x is None or x is pd.NA or (isinstance(x, float) and np.isnan(x))
            y_missing = y is None or y is pd.NA or (isinstance(y, float) and np.isnan(y))
            if x_missing and y_missing:
                continue
            if isinstance(x, float) or isinstance(y, float):
                if x_missing or y_missing or not np.isclose(float(x), float(y), rtol=1e-9, atol=1e-9):
                    return f"column {c} row {i}: {x!r} vs {y!r}"
            elif x != y:
                return f"column {c} row {i}: {x!r} vs {y!r}"
    return None
