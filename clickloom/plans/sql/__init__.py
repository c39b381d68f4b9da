"""DuckDB statements of what the queries return, used to check the Spark jobs.

Each ``<query>.sql`` file in this folder states one query's result over views
named as the input tables. Queries whose result depends on a random seed,
iteration, a fitted model or an approximation have no statement here; they are
checked against brute-force versions, round trips or held-out quality instead.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent

SQL_QUERIES = sorted(p.stem for p in _DIR.glob("*.sql"))


def duckdb_sql(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()
