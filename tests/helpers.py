"""Comparison of a DataFrame job with reference SQL run on DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

STORED = ["bank_customers", "channels", "calendar_days", "nps_responses", "csat_responses", "contacts", "nps_staging"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in STORED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v:.6g}" if abs(v) >= 1e6 else f"{round(v, 6) + 0.0:.6f}")
    if isinstance(v, decimal.Decimal):
        return (1, f"{float(v):.6f}")
    if isinstance(v, bool):
        return (2, str(v))
    if isinstance(v, int):
        return (1, f"{float(v):.6f}")
    if isinstance(v, (dt.datetime, dt.date)):
        return (3, v.isoformat())
    return (4, str(v))


def rows_of_spark(df) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:2]}"
