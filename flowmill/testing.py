"""Comparing a job's DataFrame with a DuckDB statement of the same result.

Used by the test suite: the raw Parquet tables of a folder are registered in
DuckDB as views under their table names, the SQL statement is run there, and
both results are compared as multisets of rows (doubles rounded).
"""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

from pyspark.sql import DataFrame


def duckdb_views(folder: str):
    """A DuckDB connection with every ``*.parquet`` table of ``folder`` as a view."""
    import duckdb
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "toArray"):
        return tuple(_norm(float(v), digits) for v in value.toArray())
    if isinstance(value, bytearray):
        return bytes(value)
    return value


def spark_rows(df: DataFrame, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def duckdb_rows(con, sql: str, digits: int = 6) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(_norm(v, digits) for v in row) for row in cur.fetchall())


def compare(df: DataFrame, con, sql: str, digits: int = 6) -> str | None:
    """``None`` when the job and the SQL agree, else a short description of the difference."""
    names, expected = duckdb_rows(con, sql, digits)
    if [n.lower() for n in names] != [n.lower() for n in df.columns]:
        return f"columns differ: {df.columns} vs {names}"
    got = spark_rows(df, digits)
    if got == expected:
        return None
    missing = expected - got
    extra = got - expected
    return (f"{sum(got.values())} rows vs {sum(expected.values())} expected; "
            f"missing e.g. {list(missing.elements())[:3]}; extra e.g. {list(extra.elements())[:3]}")
