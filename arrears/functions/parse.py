"""Lenient, exact-format parsing of raw text columns.

Every parser trims spaces at both ends, treats an empty result as null and
accepts exactly one layout; anything else becomes null instead of raising, so
one bad row never fails a job and ANSI mode can stay on. All of them are
built-in expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONEY_LAYOUT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
INTEGER_LAYOUT = r"^-?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_null(c: str | Column) -> Column:
    """Trim spaces at both ends; an empty result is null. Inner text is kept."""
    t = F.trim(_col(c))
    return F.when(t != F.lit(""), t)


def _guarded(c: str | Column, layout: str, sql_type: str) -> Column:
    t = blank_null(c)
    return F.when(t.rlike(layout), t.try_cast(sql_type))


def parse_timestamp(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` wall clock to TIMESTAMP_NTZ; other layouts and impossible dates give null."""
    return _guarded(c, TIMESTAMP_LAYOUT, "timestamp_ntz")


def parse_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` to DATE; ``dd-MM-yyyy`` and impossible dates give null."""
    return _guarded(c, DATE_LAYOUT, "date")


def parse_money(c: str | Column) -> Column:
    """Optional minus, digits and at most two decimals to DECIMAL(18,2); separators give null."""
    return _guarded(c, MONEY_LAYOUT, "decimal(18,2)")


def parse_integer(c: str | Column) -> Column:
    """Optional minus and digits to BIGINT (null on overflow or any other text)."""
    return _guarded(c, INTEGER_LAYOUT, "bigint")


def parse_decimal(c: str | Column, precision: int = 10, scale: int = 6) -> Column:
    """Optional minus, digits and at most ``scale`` decimals to DECIMAL(p,s); more decimals give null."""
    return _guarded(c, rf"^-?[0-9]+(\.[0-9]{{1,{scale}}})?\z", f"decimal({precision},{scale})")


PARSERS = {
    "string": blank_null,
    "timestamp": parse_timestamp,
    "date": parse_date,
    "money": parse_money,
    "integer": parse_integer,
    "geo": parse_decimal,
}
