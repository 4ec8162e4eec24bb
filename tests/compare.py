"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["sites", "gauge_records", "gauge_pages", "weather_payloads", "scored_days", "model_runs", "trials",
          "model_versions", "alias_events", "alerts", "forecast_requests"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _close(a, b, rel=1e-7, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return out


def assert_same(spark_df, ref: pd.DataFrame, key: list[str], rel=1e-7, abs_tol=1e-9, column_tol=None):
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert set(columns) <= set(ref.columns), (columns, list(ref.columns))
    a = {tuple(r[i] for i in range(len(key))): r for r in rows(got, key + [c for c in columns if c not in key])}
    b = {tuple(r[i] for i in range(len(key))): r for r in rows(ref, key + [c for c in columns if c not in key])}
    assert len(a) == len(got), "duplicate keys in Spark result"
    assert len(b) == len(ref), "duplicate keys in reference result"
    missing = set(b) - set(a)
    extra = set(a) - set(b)
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
    names = key + [c for c in columns if c not in key]
    bad = []
    for k, ra in a.items():
        rb = b[k]
        for name, x, y in zip(names, ra, rb):
            tol = (column_tol or {}).get(name, abs_tol)
            if not _close(x, y, rel, tol):
                bad.append((k, name, x, y))
    assert not bad, f"{len(bad)} differing values, first: {bad[:5]}"
