"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "stored_events",
    "topic_records",
    "collect_requests",
    "delivery_log",
    "processing_log",
    "daily_user_stats",
]


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalized_rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for record in frame[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in record))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def assert_same(df, sql: str, tables_dir: str) -> None:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows."""
    left = spark_frame(df)
    right = duckdb_frame(sql, tables_dir)
    columns = list(df.columns)
    assert sorted(columns) == sorted(right.columns), (columns, list(right.columns))
    got = normalized_rows(left, columns)
    want = normalized_rows(right, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"
