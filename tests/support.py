"""Helpers for comparing Spark results with DuckDB and with plain Python."""

from __future__ import annotations

import decimal
import math

import duckdb

RAW_TABLES = ["rides", "payments", "users", "memberships", "stations", "dates", "weather", "bikes"]


def duck_over(raw_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table registered as a view under its name."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{raw_dir}/{t}.parquet'")
    return con


def _plain(v):
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    return v


def _sort_key(row):
    return tuple((v is None, type(v).__name__, round(v, 6) if isinstance(v, float) else str(v))
                 for v in row)


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality with a relative tolerance on floating point values."""
    if len(got) != len(want):
        return False, f"row counts differ: {len(got)} != {len(want)}"
    a = sorted((tuple(_plain(v) for v in r) for r in got), key=_sort_key)
    b = sorted((tuple(_plain(v) for v in r) for r in want), key=_sort_key)
    for x, y in zip(a, b):
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, float):
                if not math.isclose(u, w, rel_tol=rel, abs_tol=1e-12):
                    return False, f"{x} != {y}"
            elif u != w:
                return False, f"{x} != {y}"
    return True, ""


def compare_with_sql(spark_df, con, sql: str) -> tuple[bool, str]:
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    if cols != spark_df.columns:
        return False, f"columns differ: {spark_df.columns} != {cols}"
    return same_rows([tuple(r) for r in spark_df.collect()], res.fetchall())
