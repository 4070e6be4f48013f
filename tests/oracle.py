"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("reviews", "businesses", "review_lines", "pair_lines", "stopwords")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__int__") and not isinstance(v, (int, bool, str)):
        return float(v)
    return v


def spark_rows(df) -> list:
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list:
    return sorted((norm(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)


def diff(a: list, b: list, limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    return (f"{len(a)} vs {len(b)} rows; only spark: {list(sa - sb)[:limit]}; "
            f"only duckdb: {list(sb - sa)[:limit]}")
