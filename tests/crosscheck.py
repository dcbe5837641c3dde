"""Compare a Spark result with the DuckDB statement that restates it."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from bedcount.operators.crosscheck_sql import duckdb_sql

TABLES = ("raw_buildings", "raw_rooms", "raw_students", "raw_assignments", "landing_lines")


def duckdb_rows(data_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(duckdb_sql(name))
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_matches(df, data_dir: str, name: str) -> None:
    """Same columns and the same multiset of rows as the DuckDB statement."""
    columns, expected = duckdb_rows(data_dir, name)
    assert df.columns == columns, (df.columns, columns)
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
