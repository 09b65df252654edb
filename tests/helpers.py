"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["metric_catalog", "chunk_index", "series_chunks", "landed_csv", "titles",
          "measurements", "ballot_sheet", "election_ballots"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``base`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x, digits) for x in v.tolist())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if pd.isna(v) if not hasattr(v, "__len__") else False:
        return None
    return v


def _sort_key(x):
    if isinstance(x, float):
        return (False, f"{x:.4f}")
    return (x is None, str(x))


def rows_of(pdf: pd.DataFrame, digits: int = 6) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple(_sort_key(x) for x in r))


def _close(x, y) -> bool:
    if x is y:
        return True
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) \
            and not isinstance(x, bool) and not isinstance(y, bool):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, digits: int = 6) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_pdf.columns), (list(got.columns), list(duck_pdf.columns))
    a, b = rows_of(got, digits), rows_of(duck_pdf, digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)
