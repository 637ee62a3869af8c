"""Counterfactual panel: treatment, newly-targeted flag and prior history per account-month.

The panel is the input to later causal work (matching, difference in
differences). Windows are partitioned by account; an account holds one row
per observed month and account row, so no window partition grows with the
data beyond the (fixed) number of months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POST_FROM = dt.date(2026, 7, 1)
#: Account-month rows that one task puts in order.
ORDERED = 100_000

PANEL_COLUMNS = [
    "month_start", "account_id", "borrower_id", "post_midyear_flag", "targeted_flag", "newly_targeted_flag",
    "loan_type", "dpd", "dpd_bucket", "risk_segment", "outstanding_amount", "state", "city",
    "borrower_conflict_flag", "prior_avg_recovery", "prior_payer_rate", "prior_avg_calls", "targeted_days",
    "campaigns_targeted", "max_priority", "recommended_voice_flag", "recommended_whatsapp_flag",
    "recommended_sms_flag", "recommended_field_flag", "calls_total", "answered_outbound_calls",
    "whatsapp_payment_clicks", "successful_recovery", "payer_flag", "ptp_count", "ptp_kept", "complaint_count",
    "severe_complaint_count", "is_complete_month",
]


def counterfactual_panel(golden: DataFrame, post_from=POST_FROM) -> DataFrame:
    """One row per account-month row with treatment, newly-targeted flag and expanding prior means."""
    return panel_by_account_row(golden, post_from).select(*PANEL_COLUMNS)


def panel_by_account_row(golden: DataFrame, post_from=POST_FROM) -> DataFrame:
    """The panel with ``account_row_id``, which tells rows of a repeated account apart.

    Months without activity are mostly zeros, which take little room in a shuffle and much in a sort. So the number of parts
    follows from the rows, not from their shuffled size.
    """
    post = post_from if isinstance(post_from, dt.date) else dt.date.fromisoformat(str(post_from))
    w = Window.partitionBy("account_id").orderBy("month_start", "account_row_id")
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    prev_targeted = F.lag("targeted_flag").over(w)
    parts = golden.count() // ORDERED + 1
    out = (golden.repartition(parts, "account_id")
           .withColumn("post_midyear_flag",
                       F.when(F.col("month_start") >= F.lit(post), F.lit(1)).otherwise(F.lit(0)).cast("int"))
           .withColumn("newly_targeted_flag",
                       F.when((F.col("targeted_flag") == 1) & (F.coalesce(prev_targeted, F.lit(0)) == 0), F.lit(1))
                       .otherwise(F.lit(0)).cast("int"))
           .withColumn("prior_avg_recovery", F.avg(F.col("successful_recovery").cast("double")).over(prior))
           .withColumn("prior_payer_rate", F.avg(F.col("payer_flag").cast("double")).over(prior))
           .withColumn("prior_avg_calls", F.avg(F.col("calls_total").cast("double")).over(prior)))
    return out.select(*PANEL_COLUMNS, "account_row_id")


def identification_set(panel: DataFrame) -> DataFrame:
    """Panel rows in complete months, for estimation."""
    return panel.filter(F.col("is_complete_month") == 1)


def strategy_version_share(targeting: DataFrame) -> DataFrame:
    """Share of each month's work-list rows by campaign strategy version.

    The window runs over the grouped result (months x versions rows), never
    over work-list rows.
    """
    g = targeting.groupBy("month_start", "strategy_version").agg(F.count(F.lit(1)).alias("target_rows"))
    total = F.sum("target_rows").over(Window.partitionBy("month_start"))
    return g.withColumn("share_of_month_targets", F.col("target_rows").cast("double") / total.cast("double"))
