"""Order-insensitive comparison of Spark results with DuckDB SQL stating the same result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["users", "movies", "movies_id", "tmdb_payloads", "rating_events", "embeddings", "fetch_log"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each collection of `base_dir` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def canon(v, places: int = 6):
    """A comparable, hashable form of one value from either engine."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(canon(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(canon(x, places) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, places) for x in v)
    if hasattr(v, "tolist"):
        return canon(v.tolist(), places)
    return v


def canon_rows(rows, places: int = 6) -> list:
    out = [tuple(canon(x, places) for x in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list:
    return canon_rows(df.collect())


def duck_rows(con, sql: str) -> list:
    return canon_rows(con.execute(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference:\n spark {a}\n duck  {b}"
