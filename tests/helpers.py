"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in Path(root).glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM '{f}'")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (Decimal, float, int)) and not isinstance(v, bool):
        r = round(float(v), 6)
        return 0.0 if r == 0 else r
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(records: list[tuple]) -> list[tuple]:
    out = [tuple(_norm_value(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    cols = rel.columns
    data = rel.fetchall()
    idx = [cols.index(c) for c in columns]
    return rows_of([tuple(r[i] for i in idx) for r in data])
