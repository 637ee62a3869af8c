"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

REL_TOL = 1e-9
ABS_TOL = 1e-9


def duckdb_over(src_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every parquet table of ``src_dir`` as a view of its own name."""
    con = duckdb.connect()
    for f in sorted(os.listdir(src_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(src_dir, f)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def assert_same_rows(spark_df, duck_rows, columns=None, ordered=False):
    """Spark rows equal DuckDB rows (column order as in the Spark frame), as a multiset unless ``ordered``."""
    cols = columns or spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    exp = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for i, (g, e) in enumerate(zip(got, exp)):
        assert len(g) == len(e), f"width {len(g)} != {len(e)}"
        for c, x, y in zip(cols, g, e):
            assert _same(x, y), f"row {i} column {c}: spark={x!r} duckdb={y!r}\n spark row={g}\n duck row={e}"
