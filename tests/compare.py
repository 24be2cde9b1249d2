"""Helpers to run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("position_reports", "report_lines", "checked_lines", "cell_scores", "rerun_scores", "run_settings")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows, duck_cols, duck_rows, columns=None, ordered=False):
    """Compares two results as multisets of rows (or in order), floats within tolerance."""
    cols = columns or duck_cols
    s = [tuple(r[c] for c in cols) for r in spark_rows]
    idx = [duck_cols.index(c) for c in cols]
    d = [tuple(r[i] for i in idx) for r in duck_rows]
    assert len(s) == len(d), f"row count {len(s)} != {len(d)}"
    if not ordered:
        def key(t):
            return tuple((x is None, str(type(x)), _norm(x)) for x in t)
        s.sort(key=key)
        d.sort(key=key)
    bad = [(a, b) for a, b in zip(s, d) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
