"""Measure helpers: case-insensitive code tests, conditional counts, safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_is(c: str | Column, *codes: str) -> Column:
    """True when the code equals one of ``codes`` ignoring case; null when the code is null."""
    u = F.upper(_col(c))
    if len(codes) == 1:
        return u == F.lit(codes[0].upper())
    return u.isin(*[x.upper() for x in codes])


def count_when(cond: Column) -> Column:
    """Rows where ``cond`` holds; a null condition counts as false. 0 over no rows."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def sum_when(cond: Column) -> Column:
    """Rows where ``cond`` holds, null over no rows (like a SQL SUM of 0/1)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def any_flag(cond: Column) -> Column:
    """1 if ``cond`` holds on any row, else 0."""
    return F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("int")


def flag(cond: Column) -> Column:
    """1 when ``cond`` holds, 0 when it is false or null."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den`` in double; null when the divisor is 0 or null."""
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    return F.when(d != F.lit(0.0), n / d)


def rel_change(new: str | Column, base: str | Column) -> Column:
    """``new / base - 1``; null when ``base`` is 0 or null."""
    return safe_div(new, base) - F.lit(1.0)


def mean(c: str | Column) -> Column:
    """Mean in double (sum / count of non-null values)."""
    return F.avg(_col(c).cast("double"))
