"""Size guards for broadcast joins and for sorts.

A side is broadcast only after its row count is proven under a limit; the
check reads at most ``limit + 1`` rows, so it stays cheap on any input.

Rows that repeat much take little room in a shuffle and much in a sort. Tasks
sized by shuffled bytes can then hold more than fits in memory and spill, so
wide rows are dealt by their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast without measuring bytes (small dimension tables).
DEFAULT_BROADCAST_ROWS = 100_000


def fits(df: DataFrame, limit: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``limit`` rows."""
    return df.limit(limit + 1).count() <= limit


def maybe_broadcast(df: DataFrame, limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it is proven small, else ``df`` unchanged (a shuffle join)."""
    return F.broadcast(df) if fits(df, limit) else df


def parts_for(df: DataFrame, rows: int) -> int:
    """How many parts of about ``rows`` rows ``df`` has, and at least one for each core."""
    return max(df.sparkSession.sparkContext.defaultParallelism, df.count() // rows + 1)
