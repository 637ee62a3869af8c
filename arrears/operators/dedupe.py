"""Event quarantine and deduplication.

Sources re-send events. A copy that agrees with the original on every
critical field is a harmless duplicate; a copy that disagrees makes the whole
id untrustworthy and the id is quarantined. Both decisions are made in one
pass keyed on the event id:

* survivor: the first copy by the ranking order.
* conflict: some copy differs from the survivor in a critical field, null
  being a value. That is the same answer as counting distinct values, but
  needs no ``Expand`` of the input per distinct column.

Both are window functions over one partitioning and ordering, so the job
shuffles the events once by id and sorts once. Event ids repeat only a
handful of times, so the key never skews.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.operators.sizing import parts_for

#: Copies that one task puts in order.
ORDERED = 200_000


def _comparable(df: DataFrame, c: str, value: str | None = None) -> Column:
    """Column ``c``, or another with values of it, as compared between copies."""
    col = F.col(value or c)
    if isinstance(df.schema[c].dataType, T.StringType):
        return F.lower(col)
    return col


def conflict_expr(df: DataFrame, critical: list[str], window=None) -> Column:
    """True when any critical field holds two distinct values across copies (null counts as one).

    Used as an aggregate (``window`` None) or over a whole-key window.
    """
    def over(c: Column) -> Column:
        return c if window is None else c.over(window)

    n = over(F.count(F.lit(1)))
    parts = []
    for c in critical:
        v = _comparable(df, c)
        cnt = over(F.count(v))
        parts.append((over(F.min(v)) != over(F.max(v))) | ((cnt > 0) & (cnt < n)))
    out = parts[0]
    for p in parts[1:]:
        out = out | p
    return F.coalesce(out, F.lit(False))


def keyed_versions(df: DataFrame, key: str, critical: list[str], order: list[Column]) -> DataFrame:
    """One row per non-null ``key``: the best copy's columns and ``_conflict``.

    ``order`` ranks copies, greatest first, compared left to right (nulls
    lowest). One shuffle on the key and one sort by (key, order) serve both
    the ranking and the whole-key conflict test.

    Results for parts of the copies merge: ``df`` may be the union of them, with ``_conflict``.
    """
    # Ranks are columns and copies are compared after the sort: else Spark sorts again, and columns made for comparing with the rows.
    ranks = {f"_order_{i}": o for i, o in enumerate(order)}
    ranked = Window.partitionBy(key).orderBy(*[F.col(r).desc_nulls_last() for r in ranks])
    whole = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    differs = [~_comparable(df, c).eqNullSafe(_comparable(df, c, f"_best_{c}")) for c in critical]
    if "_conflict" in df.columns:
        differs.append(F.col("_conflict"))
    return (df.filter(F.col(key).isNotNull()).repartition(parts_for(df, ORDERED), F.col(key))
            .withColumns(ranks)
            .withColumns({f"_best_{c}": F.first(c).over(whole) for c in critical})
            .withColumn("_differs", reduce(or_, differs))
            .withColumn("_conflict", F.max("_differs").over(whole))
            .withColumn("_rank", F.row_number().over(ranked))
            .filter(F.col("_rank") == 1)
            .select(key, "_conflict", *[c for c in df.columns if c not in (key, "_conflict")]))


def quarantine_list(versions: DataFrame, key: str) -> DataFrame:
    """Ids whose copies disagree on a critical field."""
    return versions.filter(F.col("_conflict")).select(key)


def surviving_copies(versions: DataFrame) -> DataFrame:
    """The best copy of every id that is not quarantined."""
    return versions.filter(~F.col("_conflict")).drop("_conflict")


def conflicting_ids(df: DataFrame, key: str, critical: list[str]) -> DataFrame:
    """Quarantine list straight from staged rows."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(conflict_expr(df, critical).alias("_conflict"))
            .filter(F.col("_conflict")).select(key))


def earliest_per_key(df: DataFrame, key: str, time_col: str, tie: str = "_row_id") -> DataFrame:
    """Per non-null ``key`` the row with the earliest ``time_col`` (null times last), then least ``tie``."""
    w = Window.partitionBy(key).orderBy(F.col(time_col).asc_nulls_last(), F.col(tie).asc())
    return (df.filter(F.col(key).isNotNull()).withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))
