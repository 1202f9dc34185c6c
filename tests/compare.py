"""Multiset comparison of a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

from estatebook.schemas import TABLE_NAMES


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, Decimal)):
        return Decimal(v).normalize()
    if isinstance(v, float):
        return Decimal(repr(v)).normalize()
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def compare(df, folder: str, sql: str) -> list[str]:
    """Differences between the Spark DataFrame and the statement; empty when equal."""
    cols, ref = duckdb_rows(folder, sql)
    problems = []
    if list(df.columns) != list(cols):
        problems.append(f"columns differ: {df.columns} vs {cols}")
        return problems
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    want = Counter(tuple(_norm(x) for x in r) for r in ref)
    if got != want:
        extra = list((got - want).elements())[:3]
        missing = list((want - got).elements())[:3]
        problems.append(f"rows differ ({sum(got.values())} vs {sum(want.values())}): extra={extra} missing={missing}")
    return problems
