"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, Decimal):
        return round(float(v), places)
    if isinstance(v, float):
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalize(rows, columns, places: int = 6):
    out = [tuple(_norm(r[c], places) for c in columns) for r in rows]
    return sorted(out, key=repr)


def diff(spark_rows, duck_rows, places: int = 6):
    """Rows only in the Spark result, and rows only in the DuckDB result."""
    from collections import Counter

    a = Counter(spark_rows)
    b = Counter(duck_rows)
    return list((a - b).elements()), list((b - a).elements())


def compare(spark_df, con, sql: str, places: int = 6):
    """Return (only_in_spark, only_in_duckdb, n_spark, n_duck)."""
    cols = spark_df.columns
    s_rows = [r.asDict() for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    d_rows = [dict(zip(names, r)) for r in res.fetchall()]
    missing = [c for c in cols if c not in names]
    if missing:
        raise AssertionError(f"reference SQL lacks columns {missing}")
    a = normalize(s_rows, cols, places)
    b = normalize(d_rows, cols, places)
    only_a, only_b = diff(a, b)
    return only_a, only_b, len(a), len(b)
