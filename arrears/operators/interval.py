"""Interval conversion: did a payment follow a contact within N days?

A range join of contact days against payments on ``account_id`` would pair
every contact of the busiest account with every one of its payments. Instead
payments are first summed per (account, payment date) - at most one row per
account and day - and each such day is credited to the ``days + 1``
contact dates it can follow (the payment date minus 0..days). What remains is
an equi-join on (account, date) with a fixed fan-out of ``days + 1``, which
partitions evenly and never builds pairs within an account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conversion_within(contacts: DataFrame, payments: DataFrame, key: str, contact_date: str, pay_date: str,
                      amount: str, days: int = 7) -> DataFrame:
    """Per contact row: ``converted_7d`` (int) and ``recovery_7d`` (sum of amounts, 0 if none).

    A payment on date p counts for a contact on date d when d <= p <= d + days.
    Every payment row counts for every contact row it follows.
    """
    per_day = (payments.groupBy(F.col(key).alias("_k"), F.col(pay_date).alias("_p"))
               .agg(F.count(F.lit(1)).alias("_n"), F.sum(amount).alias("_amt")))
    credited = (per_day.withColumn("_lag", F.explode(F.sequence(F.lit(0), F.lit(days))))
                .select("_k", F.date_sub("_p", F.col("_lag")).alias("_d"), "_n", "_amt")
                .groupBy("_k", "_d").agg(F.sum("_n").alias("_n"), F.sum("_amt").alias("_amt")))
    j = contacts.join(credited, (contacts[key] == credited["_k"]) & (contacts[contact_date] == credited["_d"]),
                      "left")
    zero = F.lit(0).cast(j.schema["_amt"].dataType)
    return (j.withColumn("converted_7d", F.when(F.coalesce(F.col("_n"), F.lit(0)) > 0, F.lit(1))
                         .otherwise(F.lit(0)).cast("int"))
            .withColumn("recovery_7d", F.coalesce(F.col("_amt"), zero))
            .drop("_k", "_d", "_n", "_amt"))
