"""Compare a Spark result with rows computed by DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Iterable

import duckdb
import pandas as pd

TABLES = [
    "traffic_hits", "analytics_pages", "search_pages", "inspection_pages", "keyword_requests",
    "keyword_seeds", "keyword_pages", "ad_rows", "country_codes", "geo_targets",
]


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(df: pd.DataFrame, columns: Iterable[str]) -> list[tuple]:
    cols = list(columns)
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns)


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: Iterable[str] | None = None, rel: float = 1e-6) -> None:
    got = spark_rows(spark_df)
    cols = list(columns or spark_df.columns)
    a, b = _rows(got, cols), _rows(expected, cols)
    assert len(a) == len(b), f"row count {len(a)} != expected {len(b)}"
    for ra, rb in zip(a, b):
        for name, x, y in zip(cols, ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-6), f"{name}: {ra} != {rb}"
            else:
                assert x == y, f"{name}: {ra} != {rb}"
