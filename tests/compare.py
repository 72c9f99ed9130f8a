"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("ratings", "rating_lines", "libsvm_lines", "examples", "movies")


def duckdb_result(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    if hasattr(v, "as_py"):
        return _norm(v.as_py())
    return ("other", str(v))


def _key(row):
    out = []
    for v in row:
        n = _norm(v)
        if n[0] == "num":
            out.append(("num", round(n[1], 6)))
        else:
            out.append(n)
    return repr(out)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    na, nb = _norm(a), _norm(b)
    if na[0] == "num" and nb[0] == "num":
        return math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=abs_tol)
    if na[0] == "list" and nb[0] == "list":
        return len(na[1]) == len(nb[1]) and all(
            (x == y) or (x[0] == "num" and y[0] == "num"
                         and math.isclose(x[1], y[1], rel_tol=rel, abs_tol=abs_tol))
            for x, y in zip(na[1], nb[1]))
    return na == nb


def assert_same_rows(spark_df, data_dir: str, sql: str) -> None:
    cols, expected = duckdb_result(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (
        spark_df.columns, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    actual.sort(key=_key)
    expected.sort(key=_key)
    for a, e in zip(actual, expected):
        assert all(_close(x, y) for x, y in zip(a, e)), (a, e)
