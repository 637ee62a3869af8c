"""Link events to the account master and put them on the IST clock.

Events name an ``account_id``; the account master is the canonical source of
the borrower and (for most loads) of the time zone. Linking is an inner
equi-join on ``account_id``: orphan events drop out, and an account id held by
k account rows yields k rows because the master is not deduplicated. The
busiest account holds a large share of events; the join is a shuffle join
whose skewed partitions adaptive execution splits at run time, and the
master side is broadcast only when Spark measures it under the broadcast
threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.clock import IST_OFFSET_MINUTES, month_start, to_ist


def account_keys(accounts: DataFrame) -> DataFrame:
    """The account columns events need: id, borrower and zone (rows with an id only)."""
    return (accounts.filter(F.col("account_id").isNotNull())
            .select("account_id", F.col("borrower_id").alias("_acc_borrower_id"),
                    F.col("timezone").alias("_acc_timezone")))


def link_accounts(events: DataFrame, accounts: DataFrame, zone: str = "account",
                  time_col: str = "event_at", offsets: dict[str, int] | None = None,
                  with_calendar: bool = True) -> DataFrame:
    """Join events to account rows and derive the standard linked columns.

    ``zone='account'`` converts with the account's zone (``timezone_inferred_flag`` 1),
    ``zone='event'`` with the event's own ``timezone`` column (flag 0).
    Adds ``source_borrower_id``, ``borrower_id`` (the account's), ``event_at_raw``,
    ``event_at_ist``, ``event_date_ist``, ``month_start``, ``timezone_used``,
    ``timezone_inferred_flag`` and ``borrower_id_mismatch_flag``.
    """
    offsets = IST_OFFSET_MINUTES if offsets is None else offsets
    joined = events.join(account_keys(accounts), "account_id", "inner")
    zone_col = F.col("_acc_timezone") if zone == "account" else F.col("timezone")
    ist = to_ist(F.col(time_col), zone_col, offsets)
    out = (joined
           .withColumn("source_borrower_id", F.col("borrower_id"))
           .withColumn("borrower_id", F.col("_acc_borrower_id"))
           .withColumn("event_at_raw", F.col(time_col))
           .withColumn("event_at_ist", ist)
           .withColumn("timezone_used", zone_col)
           .withColumn("timezone_inferred_flag", F.lit(1 if zone == "account" else 0).cast("int"))
           .withColumn("borrower_id_mismatch_flag",
                       F.when(F.col("source_borrower_id") == F.col("borrower_id"), F.lit(0))
                       .otherwise(F.lit(1)).cast("int")))
    if with_calendar:
        out = (out.withColumn("event_date_ist", F.to_date("event_at_ist"))
               .withColumn("month_start", month_start("event_at_ist")))
    return out.drop("_acc_borrower_id", "_acc_timezone")


def link_to_parent(child: DataFrame, parent: DataFrame, key: str, same: str, flag_name: str) -> DataFrame:
    """Left-join child rows to parent rows of equal ``key`` and flag a valid link.

    Each parent row with the child's key yields a row (a child with no parent
    keeps one row); ``flag_name`` is 1 when the parent exists and has the same
    ``same`` value, else 0. Parent keys repeat only through account fan-out,
    which is small, so the join multiplies rows by a bounded factor.
    """
    p = parent.filter(F.col(key).isNotNull()).select(F.col(key).alias("_pk"), F.col(same).alias("_ps"))
    joined = child.join(p, child[key] == p["_pk"], "left")
    valid = F.col("_pk").isNotNull() & (F.col("_ps") == child[same])
    return (joined.withColumn(flag_name, F.when(valid, F.lit(1)).otherwise(F.lit(0)).cast("int"))
            .drop("_pk", "_ps"))
