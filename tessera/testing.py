"""Comparison helpers: run reference SQL in DuckDB over the same Parquet tables and compare results.

Used by the test suite; DuckDB is imported lazily so the library itself does not need it.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re
from collections import Counter

from pyspark.sql import DataFrame


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df: DataFrame, digits: int = 6) -> list[tuple]:
    """A DataFrame's rows as comparable tuples (floats rounded, times as text)."""
    return [tuple(_norm(v, digits) for v in row) for row in df.collect()]


def duckdb_rows(sql: str, base_dir: str, digits: int = 6) -> list[tuple]:
    """Rows of ``sql`` run in DuckDB over views of the Parquet tables it names."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    names = {os.path.splitext(f)[0] for f in os.listdir(base_dir) if f.endswith(".parquet")}
    for name in names:
        if re.search(rf"\b{name}\b", sql):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return [tuple(_norm(v, digits) for v in row) for row in rows]


def diff_rows(got: list[tuple], want: list[tuple], limit: int = 5) -> str:
    """Empty string when equal as multisets, else a short description of the difference."""
    g, w = Counter(got), Counter(want)
    if g == w:
        return ""
    extra = list((g - w).elements())[:limit]
    missing = list((w - g).elements())[:limit]
    return f"rows got={len(got)} want={len(want)}; extra={extra}; missing={missing}"
