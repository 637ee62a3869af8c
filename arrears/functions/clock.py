"""Wall-clock time helpers: fixed-offset conversion to IST, month floors, tenure.

Source systems stamp events in a local wall clock and name the zone in a
separate text column. Conversion to India Standard Time uses a fixed offset
per zone name (no daylight saving applies to the zones in use); an unknown or
missing zone gives a null IST time rather than a guess.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minutes to add to a wall-clock time in the named zone to reach IST (UTC+05:30).
IST_OFFSET_MINUTES: dict[str, int] = {
    "UTC": 330,
    "ASIA/KOLKATA": 0,
    "ASIA/DUBAI": 90,
}

# Agent sessions are only trusted from these zones.
SESSION_OFFSET_MINUTES: dict[str, int] = {
    "UTC": 330,
    "ASIA/KOLKATA": 0,
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def offset_minutes(zone: str | Column, offsets: dict[str, int] | None = None) -> Column:
    """Offset in minutes for a zone name matched ignoring case; null for any other zone."""
    offsets = IST_OFFSET_MINUTES if offsets is None else offsets
    z = F.upper(_col(zone))
    expr = None
    for name, minutes in offsets.items():
        expr = (F.when(z == F.lit(name), F.lit(minutes)) if expr is None
                else expr.when(z == F.lit(name), F.lit(minutes)))
    return expr


def to_ist(ts: str | Column, zone: str | Column, offsets: dict[str, int] | None = None) -> Column:
    """Shift a TIMESTAMP_NTZ wall-clock time from ``zone`` to IST."""
    minutes = offset_minutes(zone, offsets)
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), minutes, F.lit(0))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as DATE."""
    return F.trunc(F.to_date(_col(c)), "MM")


def whole_months_between(start: str | Column, end: str | Column) -> Column:
    """Whole months from ``start`` to ``end``; a month counts once its day and time are reached."""
    return F.timestamp_diff("MONTH", _col(start), _col(end))
