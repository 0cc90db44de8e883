"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, float):
        return v  # rounded for the order only: values a hair apart can round to different sides
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    # Rows that agree up to the last digits must not change places because of those.
    def key(row: tuple, digits: int) -> tuple:
        return tuple((x is None, str(round(x, digits) if isinstance(x, float) else x)) for x in row)

    return sorted(out, key=lambda r: (key(r, digits // 2), key(r, digits)))


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, digits: int = 6, tolerance: float = 1e-6):
    """Same columns and the same rows (as a multiset), floats within ``tolerance``."""
    left = spark_df.toPandas()
    assert list(left.columns) == list(duck_pdf.columns), (list(left.columns), list(duck_pdf.columns))
    a, b = rows_of(left, digits), rows_of(duck_pdf, digits)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from DuckDB"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tolerance * max(1.0, abs(y)), (ra, rb)
            else:
                assert x == y, (ra, rb)
