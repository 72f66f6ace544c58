"""Comparison of Spark results with plain DuckDB statements of the same result over the same tables."""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ["invoice_lines", "interactions", "entity_requests", "loyalty_snapshots", "scored_outcomes"]


def duck(data_dir: str, sql: str, extra_views: dict | None = None) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each input table of ``data_dir`` as a view of its name."""
    con = duckdb.connect()
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name, path in (extra_views or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/**/*.parquet', hive_partitioning=false)")
    return con.sql(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64")
        else:
            out[c] = s.astype(object).where(s.notna(), None)
            if len(s) and s.map(lambda v: v is None or isinstance(v, Decimal)).all() and s.notna().any():
                out[c] = s.astype("float64")
            elif len(s) and isinstance(s.dropna().iloc[0] if s.notna().any() else None, date):
                out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    keys = pd.DataFrame(index=df.index)
    for c in df.columns:
        s = df[c]
        if s.dtype == "float64":
            keys[c] = s.round(6).fillna(-1e300)
        elif pd.api.types.is_datetime64_any_dtype(s):
            keys[c] = s.astype("int64")
        else:
            keys[c] = s.map(lambda v: "\x00" if v is None else str(v))
    order = keys.sort_values(list(keys.columns), kind="mergesort").index
    return df.loc[order].reset_index(drop=True)


def assert_frames_equal(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-6,
                        check_order_of_columns: bool = True) -> None:
    """Same columns and the same multiset of rows; floats compared with a tolerance."""
    if check_order_of_columns:
        assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    else:
        assert set(got.columns) == set(expected.columns)
        expected = expected[list(got.columns)]
    assert len(got) == len(expected), (len(got), len(expected))
    g = _sorted(_normalise(got))
    e = _sorted(_normalise(expected))
    for c in g.columns:
        a, b = g[c], e[c]
        if a.dtype == "float64" and b.dtype == "float64":
            ok = np.isclose(a.to_numpy(), b.to_numpy(), rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c}: first mismatch at row {int(np.argmin(ok))}: {a[~ok].head(3).tolist()} vs {b[~ok].head(3).tolist()}"
        else:
            bad = [(x, y) for x, y in zip(a.tolist(), b.tolist()) if not (x == y or (x is None and y is None) or (pd.isna(x) and pd.isna(y)))]
            assert not bad, f"column {c}: {bad[:3]}"


def assert_matches_sql(spark_df, data_dir: str, sql: str, **kw) -> None:
    """A Spark result equals the DuckDB statement of it over the same tables."""
    assert_frames_equal(spark_df.toPandas(), duck(data_dir, sql), **kw)
