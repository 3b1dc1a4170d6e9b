"""Compare a DataFrame with a DuckDB query over the same Parquet folder."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = ["classes", "riders", "bikes", "sessions", "class_requests", "rider_requests",
               "session_requests", "lap_requests", "rider_removals", "class_removals"]


def duck(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def same_rows(df, tables_dir: str, sql: str) -> tuple[bool, str]:
    got = rows(df)
    want = Counter(tuple(_norm(v) for v in r) for r in duck(tables_dir, sql))
    if got == want:
        return True, ""
    extra = list((got - want).items())[:5]
    missing = list((want - got).items())[:5]
    return False, f"{sum(got.values())} vs {sum(want.values())} rows; extra {extra}; missing {missing}"
