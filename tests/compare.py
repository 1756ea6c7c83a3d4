"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = ["price_history", "trades", "listings", "watchlists"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object and len(s.dropna()) and isinstance(s.dropna().iloc[0], dt.date) \
                and not isinstance(s.dropna().iloc[0], dt.datetime):
            out[c] = pd.to_datetime(s)
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s)
    return out


def assert_same(got: pd.DataFrame, want: pd.DataFrame, key: list[str] | None = None,
                rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Same rows (as a multiset), numbers within tolerance, NULLs in the same places."""
    got, want = _norm(got), _norm(want)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    order = key or list(got.columns)
    got = got.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    want = want.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], want[c]
        assert (a.isna().values == b.isna().values).all(), f"NULLs differ in {c}"
        mask = ~a.isna().values
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            x = a.values[mask].astype(float)
            y = b.values[mask].astype(float)
            bad = ~np.isclose(x, y, rtol=rel, atol=abs_, equal_nan=True)
            assert not bad.any(), f"{c}: {bad.sum()} values differ, e.g. {x[bad][:3]} vs {y[bad][:3]}"
        else:
            x, y = a.values[mask], b.values[mask]
            diff = [i for i, (p, q) in enumerate(zip(x, y)) if p != q]
            assert not diff, f"{c}: {len(diff)} values differ, e.g. {x[diff[0]]!r} vs {y[diff[0]]!r}"
