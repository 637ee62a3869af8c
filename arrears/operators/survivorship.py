"""Master-record survivorship.

A master load can hold several versions of one business id. ``survive_master``
keeps the most recent version per id and reports how many versions and how
many distinct profiles the id has. It is one aggregation keyed on the id:
``max_by`` over a struct ordering picks the survivor (nulls order lowest), a
count gives the versions, and a distinct count over a collated profile tuple
gives the profiles. Versions per id are few, so the key never skews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text in a profile compares ignoring case and accents.
PROFILE_COLLATION = "UNICODE_CI_AI"


def profile_value(df: DataFrame, c: str, collation: str | None = PROFILE_COLLATION) -> Column:
    """A comparable value for one profile field in which null is its own value."""
    col = F.col(c)
    if isinstance(df.schema[c].dataType, T.StringType) and collation:
        return F.struct(col.isNull().alias("n"), F.collate(F.coalesce(col, F.lit("")), collation).alias("v"))
    return F.struct(col.isNull().alias("n"), col.alias("v"))


def survive_master(df: DataFrame, key: str, profile_cols: list[str], order: list[Column],
                   conflict_flag: str, collation: str | None = PROFILE_COLLATION) -> DataFrame:
    """Latest version per non-null ``key`` with version and profile counts.

    ``order`` is a list of expressions, compared left to right, greatest wins;
    null compares below any value. Output: the survivor's columns, then
    ``source_row_count``, ``distinct_profile_count`` and ``conflict_flag``
    (1 when the id has more than one distinct profile).
    """
    data_cols = [c for c in df.columns]
    profile = F.struct(*[profile_value(df, c, collation).alias(c) for c in profile_cols])
    ranking = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    # Dealt by key once, so that counting distinct profiles shuffles nothing more.
    agg = (df.filter(F.col(key).isNotNull()).repartition(F.col(key))
           .groupBy(key)
           .agg(F.max_by(F.struct(*[F.col(c) for c in data_cols if c != key]), ranking).alias("_s"),
                F.count(F.lit(1)).alias("source_row_count"),
                F.count_distinct(profile).alias("distinct_profile_count")))
    return agg.select(
        key, "_s.*", "source_row_count", "distinct_profile_count",
        F.when(F.col("distinct_profile_count") > 1, F.lit(1)).otherwise(F.lit(0)).cast("int").alias(conflict_flag))
