"""Tests of a claimed month-on-month recovery improvement.

Each function compares a base and a compare month (parameters, defaulting to
June and July 2026) under a different lens: payment definition, metric,
targeted population, same-account cohort, portfolio mix and a fixed-mix
decomposition. All of them aggregate first and compare small results after,
so nothing is pulled to the driver.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.clock import month_start
from arrears.functions.measures import code_is, mean, rel_change, safe_div

BASE_MONTH = dt.date(2026, 6, 1)
COMPARE_MONTH = dt.date(2026, 7, 1)
MONEY_TOTAL = "decimal(38,2)"
SEGMENT = ["dpd_bucket", "risk_segment", "loan_type"]


def _d(x) -> dt.date:
    return x if isinstance(x, dt.date) else dt.date.fromisoformat(str(x))


def monthly_performance(kpis: DataFrame) -> DataFrame:
    return kpis.select("month_start", "is_complete_month", "account_population", "clean_successful_recovery",
                       "unique_paying_accounts", "targeted_accounts", "recovery_per_targeted_account",
                       "targeted_account_payer_conversion", "contact_rate", "ptp_kept_rate")


def _two_month_sums(df: DataFrame, month, amount: str, base, compare) -> DataFrame:
    b, c = F.lit(_d(base)), F.lit(_d(compare))
    return df.agg(F.sum(F.when(month == b, F.col(amount))).cast(MONEY_TOTAL).alias("base_recovery"),
                  F.sum(F.when(month == c, F.col(amount))).cast(MONEY_TOTAL).alias("compare_recovery"))


def definition_sensitivity(stg_payments: DataFrame, clean_payments: DataFrame, base=BASE_MONTH,
                           compare=COMPARE_MONTH) -> DataFrame:
    """Base and compare recovery under raw, deduplicated-source-time and deduplicated-IST definitions."""
    ok_raw = stg_payments.filter(code_is("payment_status", "SUCCESS"))
    ok_clean = clean_payments.filter(code_is("payment_status", "SUCCESS"))
    parts = [
        _two_month_sums(ok_raw, month_start("event_at"), "amount", base, compare)
        .withColumn("definition", F.lit("raw_undeduped_source_timestamp")),
        _two_month_sums(ok_clean, month_start("event_at_raw"), "amount", base, compare)
        .withColumn("definition", F.lit("deduped_source_timestamp")),
        _two_month_sums(ok_clean, F.col("month_start"), "amount", base, compare)
        .withColumn("definition", F.lit("canonical_IST")),
    ]
    u = reduce(DataFrame.unionByName, parts)
    return u.select("definition", "base_recovery", "compare_recovery",
                    rel_change("compare_recovery", "base_recovery").alias("change"))


SENSITIVITY_METRICS = ["clean_successful_recovery", "recovery_from_targeted_accounts",
                       "recovery_per_targeted_account", "targeted_account_payer_conversion",
                       "targeted_balance_recovery_proxy", "contact_rate"]


def compare_metrics(df: DataFrame, month_col: str, metrics: list[str], base, compare) -> DataFrame:
    """One row per metric: its value in the base and compare month (null if the month is absent)."""
    b, c = F.lit(_d(base)), F.lit(_d(compare))
    wide = df.agg(*[F.max(F.when(F.col(month_col) == b, F.col(m).cast("double"))).alias(f"b_{m}") for m in metrics],
                  *[F.max(F.when(F.col(month_col) == c, F.col(m).cast("double"))).alias(f"c_{m}") for m in metrics])
    rows = [F.struct(F.lit(m).alias("metric"), F.col(f"b_{m}").alias("base_value"),
                     F.col(f"c_{m}").alias("compare_value")) for m in metrics]
    return wide.select(F.inline(F.array(*rows)))


def metric_sensitivity(kpis: DataFrame, base=BASE_MONTH, compare=COMPARE_MONTH) -> DataFrame:
    """Base vs compare value and relative change of six recovery and contact metrics."""
    out = compare_metrics(kpis, "month_start", SENSITIVITY_METRICS, base, compare)
    return out.withColumn("relative_change", rel_change("compare_value", "base_value"))


DENOMINATORS = [("ALL_TARGETED", None), ("CONTACTED_ONLY", ("CONTACTED",)),
                ("NON_SKIPPED_NON_EXPIRED", ("QUEUED", "CONTACTED"))]


def denominator_sensitivity(targeting: DataFrame, golden: DataFrame, base=BASE_MONTH,
                            compare=COMPARE_MONTH) -> DataFrame:
    """Payer conversion and recovery per account in both months under three targeted populations."""
    months = [_d(base), _d(compare)]
    t = targeting.filter(F.col("month_start").isin(*months))
    sets = []
    for name, statuses in DENOMINATORS:
        s = t if statuses is None else t.filter(code_is("targeting_status", *statuses))
        sets.append(s.select(F.lit(name).alias("denominator"), "month_start", "account_id").distinct())
    target_sets = reduce(DataFrame.unionByName, sets)
    outcome = (golden.filter(F.col("month_start").isin(*months))
               .groupBy("account_id", "month_start")
               .agg(F.sum("payer_flag").alias("_payers"), F.sum("successful_recovery").alias("_rec")))
    j = target_sets.join(outcome, ["account_id", "month_start"], "left")
    g = j.groupBy("denominator", "month_start").agg(
        F.count(F.lit(1)).alias("denominator_accounts"),
        F.coalesce(F.sum("_payers"), F.lit(0)).cast("bigint").alias("paying_accounts"),
        F.coalesce(F.sum("_rec"), F.lit(0)).cast(MONEY_TOTAL).alias("recovery"))
    return g.select("denominator", "month_start", "denominator_accounts", "paying_accounts", "recovery",
                    safe_div("paying_accounts", "denominator_accounts").alias("payer_conversion"),
                    safe_div("recovery", "denominator_accounts").alias("recovery_per_account"))


def same_account_cohort(targeting: DataFrame, golden: DataFrame, base=BASE_MONTH,
                        compare=COMPARE_MONTH) -> DataFrame:
    """Recovery per account in both months for accounts targeted in both, only base or only compare."""
    b, c = _d(base), _d(compare)
    who = (targeting.filter(F.col("month_start").isin(b, c) & F.col("account_id").isNotNull())
           .groupBy("account_id")
           .agg(F.max(F.col("month_start") == F.lit(b)).alias("_in_b"),
                F.max(F.col("month_start") == F.lit(c)).alias("_in_c")))
    cohort = (F.when(F.col("_in_b") & F.col("_in_c"), F.lit("TARGETED_BOTH_MONTHS"))
              .when(F.col("_in_b"), F.lit("JUNE_ONLY")).otherwise(F.lit("JULY_ONLY")))
    mb, mc = F.col("month_start") == F.lit(b), F.col("month_start") == F.lit(c)
    zero = F.lit(0)
    outcome = (golden.filter(F.col("month_start").isin(b, c))
               .groupBy("account_id")
               .agg(F.sum(F.when(mb, F.col("successful_recovery")).otherwise(zero)).alias("_rb"),
                    F.sum(F.when(mc, F.col("successful_recovery")).otherwise(zero)).alias("_rc"),
                    F.max(F.when(mb, F.col("payer_flag")).otherwise(zero)).alias("_pb"),
                    F.max(F.when(mc, F.col("payer_flag")).otherwise(zero)).alias("_pc")))
    j = who.withColumn("cohort", cohort).join(outcome, "account_id", "inner")
    g = j.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("_rb").cast(MONEY_TOTAL).alias("base_recovery"),
        F.sum("_rc").cast(MONEY_TOTAL).alias("compare_recovery"),
        mean("_pb").alias("base_payer_rate"), mean("_pc").alias("compare_payer_rate"))
    return g.select(
        "cohort", "accounts", "base_recovery", "compare_recovery",
        safe_div("base_recovery", "accounts").alias("base_recovery_per_account"),
        safe_div("compare_recovery", "accounts").alias("compare_recovery_per_account"),
        rel_change(safe_div("compare_recovery", "accounts"), safe_div("base_recovery", "accounts"))
        .alias("recovery_per_account_change"),
        "base_payer_rate", "compare_payer_rate")


def portfolio_mix(golden: DataFrame, base=BASE_MONTH, compare=COMPARE_MONTH) -> DataFrame:
    """Targeted portfolio by segment in the base and compare months."""
    g = golden.filter(F.col("month_start").isin(_d(base), _d(compare)) & (F.col("targeted_flag") == 1))
    a = g.groupBy("month_start", *SEGMENT).agg(
        F.count(F.lit(1)).alias("targeted_accounts"),
        F.sum("successful_recovery").cast(MONEY_TOTAL).alias("recovery"),
        mean("payer_flag").alias("payer_rate"), mean("outstanding_amount").alias("avg_outstanding_amount"))
    return a.select("month_start", *SEGMENT, "targeted_accounts", "recovery",
                    safe_div("recovery", "targeted_accounts").alias("recovery_per_targeted_account"),
                    "payer_rate", "avg_outstanding_amount")


def fixed_mix_decomposition(golden: DataFrame, base=BASE_MONTH, compare=COMPARE_MONTH,
                            segment: list[str] | None = None) -> DataFrame:
    """Split the targeted recovery change into a mix effect and a within-segment effect.

    Expected compare recovery prices each compare-month segment at the base
    month's recovery per row of the same segment; segments with a null key or
    absent in the base month add nothing to the expectation.
    """
    segment = segment or SEGMENT
    b, c = F.lit(_d(base)), F.lit(_d(compare))
    seg = (golden.filter(F.col("month_start").isin(_d(base), _d(compare)) & (F.col("targeted_flag") == 1))
           .groupBy("month_start", *segment)
           .agg(F.count(F.lit(1)).alias("_n"), F.sum("successful_recovery").alias("_rec")))
    base_rates = (seg.filter(F.col("month_start") == b)
                  .select(*segment, safe_div("_rec", "_n").alias("_rate")))
    cmp_mix = seg.filter(F.col("month_start") == c).select(*segment, F.col("_n").alias("_cn"))
    expected = (cmp_mix.join(base_rates, segment, "inner")
                .agg(F.sum(F.col("_cn").cast("double") * F.col("_rate")).alias("expected_compare_recovery")))
    observed = seg.agg(F.sum(F.when(F.col("month_start") == b, F.col("_rec"))).cast(MONEY_TOTAL)
                       .alias("observed_base_recovery"),
                       F.sum(F.when(F.col("month_start") == c, F.col("_rec"))).cast(MONEY_TOTAL)
                       .alias("observed_compare_recovery"))
    j = observed.crossJoin(expected)
    e = F.col("expected_compare_recovery")
    return j.select(
        "observed_base_recovery", "expected_compare_recovery", "observed_compare_recovery",
        (e - F.col("observed_base_recovery").cast("double")).alias("estimated_mix_effect"),
        (F.col("observed_compare_recovery").cast("double") - e).alias("estimated_within_segment_effect"),
        F.lit("DESCRIPTIVE: static DPD/outstanding fields limit historical causal interpretation").alias("caveat"))
