"""Compare a Spark result with the same result written in SQL and run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb


def duck(tables_dir: str, sql: str):
    """Run ``sql`` in DuckDB with every Parquet table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def rows_match(spark_rows, duck_rows, digits: int = 6) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v, digits) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y, digits):
            return False, f"first difference: spark {x} vs sql {y}"
    return True, ""


def _close(x, y, digits):
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, (float, int)) and not isinstance(v, bool):
            if not math.isclose(u, float(v), rel_tol=10 ** -(digits - 1), abs_tol=10 ** -digits):
                return False
        elif isinstance(u, tuple) and isinstance(v, tuple):
            if not _close(u, v, digits):
                return False
        elif u != v:
            if isinstance(u, (int, float)) and isinstance(v, (int, float)) and math.isclose(u, v, rel_tol=1e-9):
                continue
            return False
    return True


def assert_matches_sql(df, tables_dir: str, sql: str, digits: int = 6):
    cols, expected = duck(tables_dir, sql)
    got = [tuple(r) for r in df.select(*cols).collect()]
    ok, why = rows_match(got, expected, digits)
    assert ok, why
