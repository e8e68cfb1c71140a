"""Comparison of a Spark result with a DuckDB result or with expected rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "item") and getattr(v, "ndim", 0) == 0:
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return sorted((tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False)), key=repr)


def assert_same(spark_df, duck_con, sql: str) -> int:
    """Spark result and DuckDB result hold the same rows (as multisets) and columns."""
    got = spark_df.toPandas()
    want = duck_con.execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    if g != w:
        gs, ws = set(g), set(w)
        missing = [r for r in w if r not in gs][:5]
        extra = [r for r in g if r not in ws][:5]
        raise AssertionError(
            f"{len(g)} rows vs {len(w)} expected\nmissing: {missing}\nextra: {extra}"
        )
    return len(g)
