"""Comparison helpers: run reference SQL in DuckDB over the same Parquet files
and compare results with Spark's as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return round(float(v), places) + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, places) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows(pdf: pd.DataFrame, places: int = 6) -> Counter:
    out = Counter()
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out[tuple(None if (x is pd.NaT or (isinstance(x, float) and math.isnan(x))) else _norm(x, places)
                  for x in rec)] += 1
    return out


def duckdb_frame(con: duckdb.DuckDBPyConnection, sql: str) -> pd.DataFrame:
    """Run SQL and return a pandas frame with dates as ``datetime.date``."""
    return con.execute(sql).to_arrow_table().to_pandas()


def spark_rows(df, places: int = 6) -> Counter:
    return rows(df.toPandas(), places)


def assert_same_rows(actual: Counter, expected: Counter, label: str = "") -> None:
    if actual == expected:
        return
    missing = expected - actual
    extra = actual - expected
    raise AssertionError(
        f"{label}: {sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows\n"
        f"missing e.g. {list(missing)[:3]}\nextra e.g. {list(extra)[:3]}")
