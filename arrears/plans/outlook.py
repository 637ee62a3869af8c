"""How sure a change in recovery is, and where the running month will end."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.measures import code_is, rel_change, safe_div
from arrears.plans.claim import BASE_MONTH, COMPARE_MONTH, _d, metric_sensitivity, same_account_cohort

#: Redrawn samples, and the growth that was claimed.
DRAWS, CLAIMED = 2000, 0.11
#: What each metric divides: a sum over accounts by another (None: the sum itself).
RATIOS = {
    "clean_successful_recovery": ("recovery", None),
    "recovery_per_targeted_account": ("targeted_recovery", "targeted"),
    "targeted_account_payer_conversion": ("targeted_payers", "targeted"),
    "same_account_recovery": ("steady_recovery", None),  # both months have the same accounts
}
_SUMS = ["recovery", "targeted_recovery", "targeted_payers", "targeted", "steady_recovery"]


def _account_sums(golden: DataFrame, base: dt.date, compare: dt.date) -> DataFrame:
    """What each account adds to the sums of both months, in hundredths for money, and ``accounts``, how many add the same."""
    paise = (F.col("successful_recovery") * 100).cast("long")
    targeted = F.col("targeted_flag") == 1
    value = {"recovery": paise, "targeted_recovery": F.when(targeted, paise), "targeted_payers": F.when(targeted, F.col("payer_flag").cast("long")),
             "targeted": F.col("targeted_flag").cast("long")}
    in_month = lambda m, v: F.coalesce(F.sum(F.when(F.col("month_start") == F.lit(m), v)), F.lit(0))
    sums = golden.filter(F.col("month_start").isin(base, compare)).groupBy("account_id").agg(
        *[in_month(m, v).alias(f"{side}_{name}") for side, m in (("base", base), ("compare", compare)) for name, v in value.items()])
    steady = F.col("account_id").isNotNull() & (F.col("base_targeted") > 0) & (F.col("compare_targeted") > 0)
    sums = sums.withColumns({f"{side}_steady_recovery": F.when(steady, F.col(f"{side}_recovery")).otherwise(0) for side in ("base", "compare")})
    columns = [f"{side}_{name}" for side in ("base", "compare") for name in _SUMS]
    return sums.groupBy(*columns).agg(F.count(F.lit(1)).alias("accounts"))


def _redrawn(groups: DataFrame, draws: int) -> DataFrame:
    """The sums of ``draws`` samples: ``draw`` and a column for each sum.

    In a sample drawn with replacement, an account comes up about as often as a Poisson number of mean one says, independently of
    others. So each group of equal accounts draws its numbers alone, seeded by what it adds, and one pass over
    the accounts gives all samples.
    """
    names = [c for c in groups.columns if c != "accounts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((draws, len(names)), np.int64)
        for batch in batches:
            values = np.column_stack([batch[n].to_numpy() for n in names]).reshape(-1, len(names))
            for value, accounts in zip(values, batch["accounts"].to_pylist()):
                times = np.random.default_rng(value.view(np.uint64)).poisson(accounts, draws)
                total += times[:, None] * value
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(draws)), *[pa.array(total[:, i]) for i in range(len(names))]], names=["draw", *names])

    schema = ", ".join(f"{c} long" for c in ["draw", *names])
    return groups.mapInArrow(run, schema).groupBy("draw").agg(*[F.sum(n).alias(n) for n in names])


def recovery_change_intervals(kpis: DataFrame, targeting: DataFrame, golden: DataFrame, base=BASE_MONTH, compare=COMPARE_MONTH,
                              claimed: float = CLAIMED, draws: int = DRAWS) -> DataFrame:
    """Per metric: its change between the months, the bounds within which it falls in 95 of 100 redrawn sets of accounts, and whether ``claimed`` lies in them."""
    base, compare = _d(base), _d(compare)
    cohort = same_account_cohort(targeting, golden, base, compare).filter("cohort = 'TARGETED_BOTH_MONTHS'").agg(
        F.max("base_recovery_per_account").alias("base_value"), F.max("compare_recovery_per_account").alias("compare_value"))
    values = (metric_sensitivity(kpis, base, compare).filter(F.col("metric").isin(*RATIOS)).select("metric", "base_value", "compare_value")
              .union(cohort.select(F.lit("same_account_recovery"), "base_value", "compare_value")))
    samples = _redrawn(_account_sums(golden, base, compare), draws)
    level = lambda side, over, under: F.col(f"{side}_{over}") if under is None else safe_div(f"{side}_{over}", f"{side}_{under}")
    changes = [F.struct(F.lit(m).alias("metric"), rel_change(level("compare", *r), level("base", *r)).alias("change")) for m, r in RATIOS.items()]
    bounds = (samples.select(F.inline(F.array(*changes))).groupBy("metric")
              .agg(F.percentile("change", F.array(F.lit(0.025), F.lit(0.975))).alias("bounds")))
    inside = F.lit(claimed).between(F.col("lower"), F.col("upper")).cast("int")
    return (values.join(bounds, "metric", "left")
            .select("metric", "base_value", "compare_value", rel_change("compare_value", "base_value").alias("relative_change"),
                    F.col("bounds")[0].alias("lower"), F.col("bounds")[1].alias("upper"))
            .withColumn("claim_inside_flag", inside))


def month_end_forecast(payments: DataFrame, partial_month="2026-08-01", days_seen: int = 8) -> DataFrame:
    """Per month: the recovery that its first days foretell, by the share that these days had in the other full months, and how far that is from what came.

    The share of a month never enters its own estimate, so the errors of full months are those to expect for the running one.
    """
    partial = F.lit(_d(partial_month))
    early = F.when(F.dayofmonth("event_date_ist") <= days_seen, F.coalesce("amount", F.lit(0)))
    months = (payments.filter(code_is("payment_status", "SUCCESS") & F.col("event_date_ist").isNotNull() & (F.col("month_start") <= partial))
              .groupBy("month_start").agg(F.coalesce(F.sum(early), F.lit(0)).cast("decimal(38,2)").alias("recovery_to_day"),
                                          F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("_all")))
    full = F.when(F.col("month_start") < partial, F.col("_all"))
    every = Window.partitionBy(F.lit(1))  # a row for each month
    share = safe_div("recovery_to_day", "actual_recovery")
    others = F.count("_share").over(every) - F.when(F.col("_share").isNotNull(), 1).otherwise(0)
    expected = (F.sum("_share").over(every) - F.coalesce("_share", F.lit(0.0))) / F.when(others > 0, others)
    return (months.withColumn("actual_recovery", full).withColumn("_share", share).withColumn("expected_share", expected)
            .withColumn("estimated_recovery", safe_div("recovery_to_day", "expected_share"))
            .select("month_start", "recovery_to_day", "expected_share", "estimated_recovery", "actual_recovery",
                    rel_change("estimated_recovery", "actual_recovery").alias("relative_error")))


def executive_dashboard(kpis: DataFrame, cohorts: DataFrame, scenarios: DataFrame, base=BASE_MONTH, compare=COMPARE_MONTH) -> DataFrame:
    """Every figure of the leadership page: ``section_no``, ``section``, ``item``, ``measure`` and ``value``.

    Figures that cannot be computed stay in the table with a null value.
    """
    def section(no: int, name: str, rows: DataFrame, item, measures: list[str]) -> DataFrame:
        figures = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
        return rows.select(F.lit(no).alias("section_no"), F.lit(name).alias("section"), item.alias("item"), F.inline(F.array(*figures)))

    def cohort(name: str, *measures: str) -> DataFrame:  # always one row
        return cohorts.filter(F.col("cohort") == name).agg(*[F.max(m).alias(m) for m in measures]).withColumn("item", F.lit(name))

    both = cohort("TARGETED_BOTH_MONTHS", "base_recovery_per_account", "compare_recovery_per_account").select(
        F.lit("same_account_recovery").alias("metric"), F.col("base_recovery_per_account").alias("base_value"),
        F.col("compare_recovery_per_account").alias("compare_value")).withColumn("relative_change", rel_change("compare_value", "base_value"))
    changes = metric_sensitivity(kpis, base, compare).filter("metric != 'recovery_from_targeted_accounts'").select(*both.columns).union(both)
    parts = [
        section(1, "changes", changes, F.col("metric"), ["base_value", "compare_value", "relative_change"]),
        section(2, "monthly_recovery", kpis.filter("is_complete_month = 1"), F.date_format("month_start", "yyyy-MM"), ["clean_successful_recovery"]),
        section(3, "new_targets", cohort("JUNE_ONLY", "base_recovery_per_account"), F.col("item"), ["base_recovery_per_account"]),
        section(3, "new_targets", cohort("JULY_ONLY", "compare_recovery_per_account"), F.col("item"), ["compare_recovery_per_account"]),
        section(4, "scenarios", scenarios, F.col("scenario"), ["assumed_incremental_lift", "annual_incremental_recovery",
                                                               "first_year_gross_recovery_roi", "gross_break_even_months"])]
    return reduce(DataFrame.union, parts)
