"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.asDict().items())))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("o", v)


def _sort_key(row):
    return repr(tuple(("f", round(x[1], 6)) if x[0] == "f" and not math.isnan(x[1]) else x for x in row))


def _close(a, b, rel: float) -> bool:
    if a[0] == "f" or b[0] == "f":
        x, y = float(a[1]) if a[1] is not None else None, float(b[1]) if b[1] is not None else None
        if x is None or y is None:
            return x is y
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    if {a[0], b[0]} <= {"i", "b"}:
        return a[1] == b[1]
    return a == b


def rows_equal(spark_rows, duck_rows, rel: float = 1e-9) -> tuple[bool, str]:
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} duckdb {len(right)}"
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return False, f"first difference: spark {a} duckdb {b}"
    return True, ""


def assert_same(df, sql: str, data_dir: str, rel: float = 1e-9) -> None:
    con = duckdb_over(data_dir)
    rel_duck = con.sql(sql)
    duck_cols = rel_duck.columns
    duck_rows = rel_duck.fetchall()
    assert list(df.columns) == list(duck_cols), (df.columns, duck_cols)
    ok, why = rows_equal(df.collect(), duck_rows, rel)
    assert ok, why
