"""DuckDB statements of what each query returns, used to test the Spark plans.

``layers.sql`` defines every intermediate table (staging, masters, clean
events, account-month table, KPI layers) as common table expressions over the
raw loads registered as views under their own names; each ``<query>.sql``
holds the final SELECT of one query. ``duckdb_sql(name)`` joins the two into
one statement. The SQL is written independently of the DataFrame code so the
two can check each other.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    """Names of the queries with a DuckDB statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "layers")
