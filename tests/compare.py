"""Comparing a job's result with its reference SQL run in DuckDB.

Values are normalised to plain Python (decimals as exact text, lists as
tuples, timestamps as UTC text) and compared as multisets, so row order and
physical types that mean the same value do not matter.
"""

from __future__ import annotations

import datetime as _dt
from collections import Counter
from decimal import Decimal
from typing import Iterable

from pyspark.sql import DataFrame


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalised_rows(rows: Iterable, columns: list[str]) -> Counter:
    return Counter(tuple(_norm(r[i]) for i in range(len(columns))) for r in rows)


def duckdb_rows(sql: str, folder: str, tables: Iterable[str]):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder.rstrip('/')}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def differences(df: DataFrame, sql: str, folder: str, tables: Iterable[str]) -> list[str]:
    """Human-readable differences between a DataFrame and a SQL result (empty when equal)."""
    cols, expected = duckdb_rows(sql, folder, tables)
    got_cols = df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        problems.append(f"columns differ: spark {got_cols} vs sql {cols}")
        return problems
    got = normalised_rows(df.collect(), got_cols)
    exp = normalised_rows(expected, cols)
    if got != exp:
        extra, lost = got - exp, exp - got
        problems.append(f"{sum(extra.values())} rows only in spark, {sum(lost.values())} only in sql")
        problems += [f"  spark: {r}" for r in list(extra)[:3]] + [f"  sql:   {r}" for r in list(lost)[:3]]
    return problems
