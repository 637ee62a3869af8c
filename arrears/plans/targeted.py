"""The targeted-account view: a lighter chain on staged data, source clock, exact codes.

This chain answers the same month-on-month question from a different table:
one row per targeted account and month (distinct work-list pairs), with the
account's first-delivered attributes and that month's recovery from simply
deduplicated payments (earliest copy per payment id, no quarantine, no zone
shift). Its numbers differ from the account-month table on purpose; both are
kept so the difference can be explained.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.functions.clock import month_start
from arrears.functions.measures import mean, rel_change, safe_div
from arrears.operators.dedupe import earliest_per_key

BASE_MONTH = dt.date(2026, 6, 1)
COMPARE_MONTH = dt.date(2026, 7, 1)
PARTIAL_MONTH = dt.date(2026, 8, 1)
PARTIAL_DAYS = 8
MONEY_TOTAL = "decimal(38,2)"


def _d(x) -> dt.date:
    return x if isinstance(x, dt.date) else dt.date.fromisoformat(str(x))


def simple_payments(stg_payments: DataFrame) -> DataFrame:
    """Earliest copy per payment id (null times last, then least ``_row_id``) with month and recovered flag."""
    p = earliest_per_key(stg_payments, "payment_id", "event_at")
    return (p.withColumn("month", month_start("event_at"))
            .withColumn("recovered", F.coalesce(F.col("payment_status") == F.lit("SUCCESS"), F.lit(False))))


def first_account_rows(stg_accounts: DataFrame) -> DataFrame:
    """The first delivered row (least ``_row_id``) of every account id."""
    return earliest_per_key(stg_accounts, "account_id", "_row_id")


def monthly_account_recovery(payments: DataFrame) -> DataFrame:
    """Recovered amount per account and month."""
    return (payments.filter(F.col("recovered") & F.col("month").isNotNull())
            .groupBy("account_id", "month").agg(F.sum("amount").alias("_rec")))


def targeted_account_month(stg_targeting: DataFrame, stg_accounts: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """One row per distinct (month of target date, account) with attributes and recovery."""
    targets = (stg_targeting.select(month_start("target_date").alias("month"), "account_id")
               .filter(F.col("month").isNotNull() & F.col("account_id").isNotNull()).distinct())
    acc = first_account_rows(stg_accounts).select("account_id", "borrower_id", "loan_type", "outstanding_amount",
                                                  "dpd", "risk_segment", "status")
    rec = monthly_account_recovery(simple_payments(stg_payments))
    j = targets.join(acc, "account_id", "left").join(rec, ["account_id", "month"], "left")
    amount = F.coalesce(F.col("_rec"), F.lit(0)).cast(MONEY_TOTAL)
    return j.select("month", "account_id", "borrower_id", "loan_type", "outstanding_amount", "dpd", "risk_segment",
                    "status", amount.alias("recovered_amount"), (amount > 0).alias("made_payment"))


def targeted_monthly_kpis(tam: DataFrame) -> DataFrame:
    """Monthly targeted accounts, recovery, payers, recovery per target, conversion and share of outstanding."""
    a = tam.groupBy("month").agg(
        F.count_distinct("account_id").alias("targeted_accounts"),
        F.sum("recovered_amount").cast(MONEY_TOTAL).alias("total_recovery"),
        F.count(F.when(F.col("made_payment"), F.lit(1))).alias("paying_accounts"),
        F.sum("outstanding_amount").cast(MONEY_TOTAL).alias("targeted_outstanding"))
    return a.select("month", "targeted_accounts", "total_recovery", "paying_accounts", "targeted_outstanding",
                    safe_div("total_recovery", "targeted_accounts").alias("recovery_per_target"),
                    (F.lit(100.0) * safe_div("paying_accounts", "targeted_accounts")).alias("payer_conversion_pct"),
                    (F.lit(100.0) * safe_div("total_recovery", "targeted_outstanding"))
                    .alias("recovery_pct_of_outstanding"))


COMPARISON_METRICS = ["targeted_accounts", "total_recovery", "recovery_per_target", "payer_conversion_pct",
                      "recovery_pct_of_outstanding"]


def targeted_month_comparison(kpis: DataFrame, base=BASE_MONTH, compare=COMPARE_MONTH) -> DataFrame:
    """Base vs compare month of five targeted KPIs with percent change."""
    b, c = F.lit(_d(base)), F.lit(_d(compare))
    m = COMPARISON_METRICS
    wide = kpis.agg(*[F.max(F.when(F.col("month") == b, F.col(x).cast("double"))).alias(f"b_{x}") for x in m],
                    *[F.max(F.when(F.col("month") == c, F.col(x).cast("double"))).alias(f"c_{x}") for x in m])
    rows = [F.struct(F.lit(x).alias("metric"), F.col(f"b_{x}").alias("base_value"),
                     F.col(f"c_{x}").alias("compare_value")) for x in m]
    out = wide.select(F.inline(F.array(*rows)))
    return out.withColumn("change_pct", F.lit(100.0) * rel_change("compare_value", "base_value"))


def _membership(tam: DataFrame, base, compare) -> DataFrame:
    b, c = _d(base), _d(compare)
    return (tam.filter(F.col("month").isin(b, c)).groupBy("account_id")
            .agg(F.max(F.col("month") == F.lit(b)).alias("_in_b"), F.max(F.col("month") == F.lit(c)).alias("_in_c")))


def targeted_same_account_change(tam: DataFrame, base=BASE_MONTH, compare=COMPARE_MONTH) -> DataFrame:
    """Recovery per account in both months for accounts targeted in both."""
    b, c = _d(base), _d(compare)
    both = _membership(tam, b, c).filter(F.col("_in_b") & F.col("_in_c")).select("account_id")
    rows = tam.filter(F.col("month").isin(b, c)).join(both, "account_id", "left_semi")
    a = (rows.groupBy("month").agg(F.count_distinct("account_id").alias("accounts"),
                                   F.sum("recovered_amount").cast(MONEY_TOTAL).alias("recovery"))
         .withColumn("recovery_per_account", safe_div("recovery", "accounts")))
    base_rate = F.max(F.when(F.col("month") == F.lit(b), F.col("recovery_per_account"))).over(Window.partitionBy())
    change = F.when(F.col("month") == F.lit(c), F.lit(100.0) * rel_change("recovery_per_account", base_rate))
    return a.select("month", "accounts", "recovery", "recovery_per_account", change.alias("change_pct"))


MIX_GROUPS = ["base_only", "both", "new_compare"]


def targeted_mix_groups(tam: DataFrame, base=BASE_MONTH, compare=COMPARE_MONTH) -> DataFrame:
    """Base-only, both-month and new compare-month groups: accounts, recovery per account, conversion."""
    b, c = _d(base), _d(compare)
    mem = _membership(tam, b, c)
    rows = tam.filter(F.col("month").isin(b, c)).join(mem, "account_id", "inner")
    is_b = F.col("month") == F.lit(b)
    group = (F.when(is_b & F.col("_in_b") & ~F.col("_in_c"), F.lit("base_only"))
             .when(is_b & F.col("_in_b") & F.col("_in_c"), F.lit("both"))
             .when(~is_b & F.col("_in_c") & ~F.col("_in_b"), F.lit("new_compare")))
    a = (rows.withColumn("group", group).filter(F.col("group").isNotNull())
         .groupBy("group").agg(F.count_distinct("account_id").alias("_accounts"),
                               F.sum("recovered_amount").alias("_rec"),
                               mean(F.col("made_payment").cast("int")).alias("_paid")))
    labels = tam.sparkSession.createDataFrame([(g, i) for i, g in enumerate(MIX_GROUPS)],
                                              T.StructType([T.StructField("group", T.StringType()),
                                                            T.StructField("_order", T.IntegerType())]))
    j = F.broadcast(labels).join(a, "group", "left")
    return (j.select("group", F.coalesce(F.col("_accounts"), F.lit(0)).cast("bigint").alias("accounts"),
                     safe_div("_rec", "_accounts").alias("recovery_per_account"),
                     (F.lit(100.0) * F.col("_paid")).alias("payer_conversion_pct"), "_order")
            .orderBy("_order").drop("_order"))


def _view(tam: DataFrame, partial_month) -> DataFrame:
    return tam.filter(F.col("month") < F.lit(_d(partial_month)))


def _band_measures(df: DataFrame, key: str) -> DataFrame:
    a = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.sum("recovered_amount").alias("_rec"),
                            F.count(F.when(F.col("made_payment"), F.lit(1))).alias("_payers"))
    return a


def targeted_risk_view(tam: DataFrame, partial_month=PARTIAL_MONTH) -> DataFrame:
    """Recovery per target and conversion by risk segment before the partial month, best first."""
    v = _view(tam, partial_month).filter(F.col("risk_segment").isNotNull())
    a = _band_measures(v, "risk_segment")
    return (a.select("risk_segment", F.col("_n").alias("targeted_accounts"),
                     F.col("_rec").cast(MONEY_TOTAL).alias("recovery"), F.col("_payers").alias("payers"),
                     safe_div("_rec", "_n").alias("recovery_per_target"),
                     (F.lit(100.0) * safe_div("_payers", "_n")).alias("payer_conversion_pct"))
            .orderBy(F.col("recovery_per_target").desc_nulls_last(), "risk_segment"))


# Days-past-due bands (right-closed): label, lower bound (exclusive), upper bound (inclusive, None = open).
DPD_BANDS = [("0", -1, 0), ("1-30", 0, 30), ("31-60", 30, 60), ("61-90", 60, 90), ("90+", 90, None)]


def dpd_band(c: str = "dpd"):
    x = F.col(c)
    expr = None
    for label, lo, hi in DPD_BANDS:
        cond = (x > lo) if hi is None else ((x > lo) & (x <= hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def targeted_dpd_view(tam: DataFrame, partial_month=PARTIAL_MONTH) -> DataFrame:
    """Recovery per target and conversion by DPD band before the partial month; empty bands kept."""
    v = _view(tam, partial_month).withColumn("dpd_band", dpd_band()).filter(F.col("dpd_band").isNotNull())
    a = _band_measures(v, "dpd_band")
    bands = tam.sparkSession.createDataFrame([(label, i) for i, (label, _, _) in enumerate(DPD_BANDS)],
                                             T.StructType([T.StructField("dpd_band", T.StringType()),
                                                           T.StructField("_order", T.IntegerType())]))
    j = F.broadcast(bands).join(a, "dpd_band", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return (j.select("dpd_band", n.alias("targets"),
                     F.coalesce(F.col("_rec"), F.lit(0)).cast(MONEY_TOTAL).alias("recovery"),
                     F.coalesce(F.col("_payers"), F.lit(0)).cast("bigint").alias("payers"),
                     safe_div("_rec", "_n").alias("recovery_per_target"),
                     (F.lit(100.0) * safe_div("_payers", "_n")).alias("payer_conversion_pct"), "_order")
            .orderBy("_order").drop("_order"))


def monthly_recovery_trend(stg_payments: DataFrame, partial_month=PARTIAL_MONTH,
                           partial_days: int = PARTIAL_DAYS) -> DataFrame:
    """Monthly recovery with month-on-month change and a per-day change fair to the partial month.

    The window runs over at most one row per calendar month, after aggregation.
    """
    p = simple_payments(stg_payments).filter(F.col("recovered") & F.col("month").isNotNull())
    m = p.groupBy("month").agg(F.sum("amount").cast(MONEY_TOTAL).alias("recovery"))
    days = (F.when(F.col("month") == F.lit(_d(partial_month)), F.lit(partial_days))
            .otherwise(F.dayofmonth(F.last_day("month"))).cast("int"))
    w = Window.orderBy("month")
    m = m.withColumn("days_in_period", days).withColumn("recovery_per_day",
                                                        F.col("recovery").cast("double") / F.col("days_in_period"))
    return m.select("month", "recovery",
                    (F.lit(100.0) * rel_change("recovery", F.lag("recovery").over(w))).alias("mom_change_pct"),
                    "days_in_period", "recovery_per_day",
                    (F.lit(100.0) * rel_change("recovery_per_day", F.lag("recovery_per_day").over(w)))
                    .alias("daily_mom_change_pct"))


def simple_call_contact_rate(stg_calls: DataFrame, business_cols: list[str]) -> DataFrame:
    """Monthly unique calls, answered calls and contact rate from whole-row deduplicated calls."""
    d = stg_calls.select(*business_cols).dropDuplicates()
    d = d.withColumn("month", month_start("event_at")).filter(F.col("month").isNotNull())
    a = d.groupBy("month").agg(F.count_distinct("call_id").alias("calls"),
                               F.count(F.when(F.col("call_status") == F.lit("ANSWERED"), F.lit(1))).alias("answered"))
    return a.withColumn("contact_rate_pct", F.lit(100.0) * safe_div("answered", "calls"))


def _mismatch_pct(events: DataFrame, first_accounts: DataFrame) -> DataFrame:
    acc = first_accounts.select("account_id", F.col("borrower_id").alias("_acc_borrower"))
    j = events.select("account_id", "borrower_id").join(acc, "account_id", "left")
    mism = F.when(F.col("borrower_id") == F.col("_acc_borrower"), F.lit(0.0)).otherwise(F.lit(1.0))
    return j.agg((F.lit(100.0) * F.avg(mism)).alias("value"))


def simple_quality_summary(stg_payments: DataFrame, stg_agents: DataFrame, stg_borrowers: DataFrame,
                           stg_calls: DataFrame, stg_accounts: DataFrame) -> DataFrame:
    """Duplicate payment ids, agent and borrower rows vs ids, and raw borrower mismatch of payments and calls."""
    first = first_account_rows(stg_accounts)
    dup = stg_payments.agg((F.count(F.lit(1)) - F.count_distinct("payment_id")
                            - F.max(F.col("payment_id").isNull().cast("int"))).cast("double").alias("value"))
    parts = [
        dup.select(F.lit("duplicate_payment_ids").alias("check"), F.coalesce("value", F.lit(0.0)).alias("value")),
        stg_agents.agg(F.count(F.lit(1)).cast("double").alias("value")).select(F.lit("agent_rows").alias("check"),
                                                                               "value"),
        stg_agents.agg(F.count_distinct("agent_id").cast("double").alias("value"))
        .select(F.lit("agent_ids").alias("check"), "value"),
        stg_borrowers.agg(F.count(F.lit(1)).cast("double").alias("value"))
        .select(F.lit("borrower_rows").alias("check"), "value"),
        stg_borrowers.agg(F.count_distinct("borrower_id").cast("double").alias("value"))
        .select(F.lit("borrower_ids").alias("check"), "value"),
        _mismatch_pct(stg_payments, first).select(F.lit("payment_mismatch_pct").alias("check"), "value"),
        _mismatch_pct(stg_calls, first).select(F.lit("call_mismatch_pct").alias("check"), "value"),
    ]
    return reduce(DataFrame.unionByName, parts)
