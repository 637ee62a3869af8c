"""Activity reports: most-called accounts, approximate reach and call-duration quantiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.measures import code_is, count_when

MONEY_TOTAL = "decimal(38,2)"


def top_called_accounts(calls: DataFrame, payments: DataFrame, k: int = 100) -> DataFrame:
    """Per month the ``k`` accounts with most clean calls (ties by account id), answered calls and recovery.

    Spark keeps the first ``k`` of each task before it brings a month together.
    """
    per = (calls.filter(F.col("month_start").isNotNull())
           .groupBy("month_start", "account_id")
           .agg(F.count(F.lit(1)).alias("calls"), count_when(code_is("call_status", "ANSWERED")).alias("answered_calls")))
    order = Window.partitionBy("month_start").orderBy(F.col("calls").desc(), "account_id")
    top = per.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    rec = (payments.filter(code_is("payment_status", "SUCCESS") & F.col("month_start").isNotNull())
           .groupBy("month_start", "account_id").agg(F.sum("amount").alias("_rec")))
    j = top.join(rec, ["month_start", "account_id"], "left")
    return j.select("month_start", "rank", "account_id", "calls", "answered_calls",
                    F.coalesce(F.col("_rec"), F.lit(0)).cast(MONEY_TOTAL).alias("recovery"))


# Relative standard deviation asked of the HyperLogLog++ sketches.
REACH_RSD = 0.01


def approx_monthly_reach(interactions: DataFrame, payments: DataFrame, rsd: float = REACH_RSD) -> DataFrame:
    """Approximate distinct accounts reached per month and channel, plus distinct payers (channel PAYER).

    HyperLogLog++ sketches merge map-side, so each group ships one fixed-size
    sketch per task whatever its size. ``interactions`` may repeat; payments without a month have a PAYER
    row of their own.
    """
    reach = (interactions.groupBy(F.trunc("interaction_date", "MM").alias("month_start"), "channel")
             .agg(F.approx_count_distinct("account_id", rsd).alias("reached_accounts")))
    payers = (payments.filter(code_is("payment_status", "SUCCESS"))
              .groupBy("month_start").agg(F.approx_count_distinct("account_id", rsd).alias("reached_accounts"))
              .select("month_start", F.lit("PAYER").alias("channel"), "reached_accounts"))
    return reduce(DataFrame.unionByName, [reach, payers])


# Accuracy of the quantile sketch: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 1000


def approx_call_duration_quantiles(calls: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile call duration per month and vendor."""
    q = F.percentile_approx("duration_sec", [0.5, 0.9, 0.99], accuracy)
    a = (calls.filter(F.col("duration_sec").isNotNull()).groupBy("month_start", "vendor_id")
         .agg(F.count(F.lit(1)).alias("calls"), q.alias("_q")))
    return a.select("month_start", "vendor_id", "calls", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"), F.col("_q")[2].cast("bigint").alias("p99"))
