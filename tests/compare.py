"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("raw_metadata", "ingestion_log", "landing_files", "governance_fields")


def tables_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (required setting)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    return v


def spark_rows(df) -> list:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), "" if x is None else x) for x in row)


def diff(spark_df, con, sql: str, ordered: bool = False, limit: int = 5) -> str:
    """An empty string when both sides agree, else a short description."""
    a = spark_rows(spark_df)
    b = duck_rows(con, sql)
    cols = spark_df.columns
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    if a == b:
        return ""
    msg = [f"spark {len(a)} rows, duckdb {len(b)} rows; columns {cols}"]
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    msg.append(f"only spark: {only_a}")
    msg.append(f"only duckdb: {only_b}")
    if not only_a and not only_b:
        msg.append("same rows, different order or multiplicity")
    return "\n".join(msg)
