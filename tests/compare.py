"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import importlib
import math
from collections import Counter

import duckdb
import numpy as np

from clickloom.sources.tables import ALL_TABLES

PLAN_MODULES = ["clicks", "visits", "audit", "ingest", "activities", "search", "click_model", "users"]


def query_function(name: str):
    """The library job registered under ``name`` (a plan function of the same name)."""
    for mod in PLAN_MODULES:
        m = importlib.import_module(f"clickloom.plans.{mod}")
        if hasattr(m, name):
            return getattr(m, name)
    m = importlib.import_module("clickloom.streaming.jobs")
    return getattr(m, name)


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ALL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        f = float(v)
        if math.isnan(f):
            return None
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(x, digits) for x in v.toArray())
    return v


def spark_rows(df, digits: int = 9):
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c], digits) for c in cols) for r in df.collect())


def duck_rows(con, sql: str, cols, digits: int = 9):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    idx = [names.index(c) for c in cols]
    return names, Counter(tuple(_norm(r[i], digits) for i in idx) for r in rows)


def diff(spark_counter: Counter, duck_counter: Counter, limit: int = 5) -> str:
    a = spark_counter - duck_counter
    b = duck_counter - spark_counter
    return (f"only spark ({sum(a.values())}): {list(a)[:limit]}\n"
            f"only duckdb ({sum(b.values())}): {list(b)[:limit]}")
