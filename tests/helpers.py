"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

RAW_TABLES = [
    "purchases",
    "buyers",
    "order_lines",
    "products",
    "sellers",
    "payments",
    "reviews",
    "geolocation",
    "category_names",
]


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6, money_tol: float = 0.0100001):
    """Row multisets equal; floats within ``tol`` relative or ``money_tol`` absolute
    (rounding of an exact half may differ between engines by one cent)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows_of(actual, list(actual.columns)), rows_of(expected, list(expected.columns))
    assert len(a) == len(e), f"{len(a)} rows vs {len(e)} expected"
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (ra, re_)
                assert math.isclose(x, y, rel_tol=tol, abs_tol=money_tol), (ra, re_)
            else:
                assert x == y, (ra, re_)
