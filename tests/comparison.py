"""Comparison of a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["order_lines", "forecast_requests", "prediction_log", "backtest_folds", "monthly_actuals"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        else:
            out.append((1, str(v)))
    return out


def rows_match(actual: list[tuple], expected: list[tuple], rel: float = 1e-7, abs_tol: float = 1e-7):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(([_norm(v) for v in r] for r in actual), key=_sort_key)
    e = sorted(([_norm(v) for v in r] for r in expected), key=_sort_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None, (ra, re_)
                assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def assert_matches_sql(df, data_dir: str, sql: str, **tol):
    """The Spark result equals the DuckDB query, ignoring row order."""
    actual = [tuple(r) for r in df.collect()]
    con = duck(data_dir)
    rel = con.sql(sql)
    names = rel.columns
    assert [c.lower() for c in df.columns] == [c.lower() for c in names], (df.columns, names)
    expected = rel.fetchall()
    rows_match(actual, expected, **tol)
    return len(actual)
