"""Row-set comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["stations", "requests", "payloads", "hourly_readings", "daily_sun",
          "weather_store", "summary_batches"]


def duckdb_rows(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _same(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        return list(a) == list(b)
    if isinstance(a, dt.datetime) != isinstance(b, dt.datetime) and isinstance(a, dt.date) \
            and isinstance(b, dt.date):
        return (a.date() if isinstance(a, dt.datetime) else a) == \
            (b.date() if isinstance(b, dt.datetime) else b)
    return a == b


def spark_rows(df) -> pd.DataFrame:
    rows = [r.asDict(recursive=True) for r in df.collect()]
    return pd.DataFrame(rows, columns=df.columns)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str],
                     rel: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = [tuple(_norm(v) for v in r) for r in actual.itertuples(index=False)]
    e = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)]
    idx = [list(actual.columns).index(k) for k in key]

    def sort_key(r):
        return tuple((x is None, str(x)) for x in (r[i] for i in idx))

    a.sort(key=sort_key)
    e.sort(key=sort_key)
    for ra, re_ in zip(a, e):
        for name, x, y in zip(actual.columns, ra, re_):
            assert _same(x, y, rel), f"{name}: {x!r} != {y!r} in row {ra[:4]} vs {re_[:4]}"
