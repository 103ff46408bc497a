"""Compare a Spark result with a SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every ``<name>.parquet`` of the folder registered as view ``name``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    """A comparable form of a cell: numbers to 6 places, NaN and NULL as markers."""
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if v.is_integer() and abs(v) < 2**53:
            return ("num", int(v))
        return ("num", round(v, 6))
    if isinstance(v, int):
        return ("num", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("list", tuple(norm(x) for x in v))
    return ("str", str(v))


def normalized(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def assert_same(df, tables_dir: str, sql: str) -> None:
    """Same column names in order, and the same rows as a multiset (floats to 6 places)."""
    names, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == names, (df.columns, names)
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        want_set = set(want)
        diff = [x for x in got if x not in want_set][:3]
        raise AssertionError(f"rows differ, e.g. {diff}")
