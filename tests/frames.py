"""Compare a Spark result with the DuckDB result of a reference SQL query."""

from __future__ import annotations

import datetime
import os

import duckdb
import numpy as np
import pandas as pd

TABLE_NAMES = ["user_behavior", "access_lines", "ad_clicks", "login_events",
               "order_events", "receipts", "marketing_events", "usage_messages",
               "device_messages", "csv_lines"]


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(_plain)
    return out


def _plain(v):
    if hasattr(v, "asDict"):
        return _plain(v.asDict())
    if isinstance(v, np.ndarray):
        return tuple(_plain(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    if type(v) is datetime.date:
        return pd.Timestamp(v)
    return v


def sort_all(df: pd.DataFrame) -> pd.DataFrame:
    keys = [c for c in df.columns]
    tmp = df.copy()
    for c in keys:
        tmp[c] = tmp[c].map(lambda v: (v is None or (isinstance(v, float) and np.isnan(v)), repr(v)))
    order = tmp.sort_values(keys).index
    return df.loc[order].reset_index(drop=True)


def assert_same_rows(spark_df, sql: str, folder: str, float_tol: float = 1e-6):
    got = normalize(spark_df.toPandas())
    want = normalize(duckdb_frame(sql, folder))
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"rows: spark {len(got)} vs sql {len(want)}"
    got, want = sort_all(got), sort_all(want)
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            assert np.allclose(a.astype(float), b.astype(float), rtol=float_tol,
                               atol=0, equal_nan=True), c
        else:
            bad = [(x, y) for x, y in zip(a.tolist(), b.tolist())
                   if not (x == y or (pd.isna(x) if not isinstance(x, tuple) else False)
                           and (pd.isna(y) if not isinstance(y, tuple) else False))]
            assert not bad, f"column {c}: {bad[:5]}"
