"""Run a query on Spark and its reference SQL on DuckDB, and compare the rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from feewise.sources.tables import INPUT_TABLES, table_path


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(base, t)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df, sql: str, base: str) -> tuple[bool, str]:
    """Order-insensitive comparison of a Spark result with the SQL result (columns by name)."""
    cols, expected = duckdb_rows(sql, base)
    spark_cols = df.columns
    if sorted(cols) != sorted(spark_cols):
        return False, f"columns differ: spark {spark_cols} sql {cols}"
    got = df.select(*cols).collect()
    a = Counter(tuple(_norm(v) for v in r) for r in got)
    b = Counter(tuple(_norm(v) for v in r) for r in expected)
    if a == b:
        return True, f"{sum(a.values())} rows match"
    extra = list((a - b).elements())[:3]
    missing = list((b - a).elements())[:3]
    return False, f"spark {sum(a.values())} rows, sql {sum(b.values())}; only spark {extra}; only sql {missing}"
