"""Compare a Spark job with its reference SQL run on DuckDB."""

import math
import os

import duckdb

from alertlake.plans import reference_sql
from alertlake.sources.schemas import TABLES


def duck(tables_dir):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(tables_dir, name):
    con = duck(tables_dir)
    rel = con.sql(reference_sql.load(name))
    return rel.columns, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool, float)):
        return float(v)
    return v


def _key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = "nan" if math.isnan(x) else f"{x:.6f}"
        out.append((x is None, "" if x is None else str(x)))
    return tuple(out)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        if math.isnan(a) or math.isnan(float(b)):
            return math.isnan(a) and math.isnan(float(b))
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return _same(b, a)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_matches(df, tables_dir, name, ordered=False):
    cols, expected = run_sql(tables_dir, name)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in got]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for i, (g, e) in enumerate(zip(got, expected)):
        assert _same(g, e), f"row {i}: spark {g} != sql {e}"
