"""Test tables and the comparison of Spark results with DuckDB queries over them."""

from __future__ import annotations

import math
import os

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SF = os.path.join(DATA_ROOT, "sf0.01")
SMALL = os.path.join(DATA_ROOT, "sf0.001")
ODD = os.path.join(DATA_ROOT, "odd")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``sf_dir`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(sf_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, f)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def _close(a, b, tol=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_frame_matches_sql(df, sql: str, sf_dir: str = SF, tol: float = 1e-6):
    """Compare a Spark result with a DuckDB query as multisets of rows, floats within ``tol``."""
    got = [tuple(r) for r in df.collect()]
    con = duck(sf_dir)
    exp_rel = con.sql(sql)
    exp = [tuple(r) for r in exp_rel.fetchall()]
    assert list(df.columns) == list(exp_rel.columns), (df.columns, exp_rel.columns)
    assert len(got) == len(exp), (len(got), len(exp))

    def key(r):
        return tuple((x is None, str(_norm(x))) for x in r)

    got_s, exp_s = sorted(got, key=key), sorted(exp, key=key)
    bad = [(g, e) for g, e in zip(got_s, exp_s) if not _close(list(g), list(e), tol)]
    assert not bad, bad[:5]
