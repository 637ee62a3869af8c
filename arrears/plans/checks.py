"""Data contracts: PASS/FAIL checks on keys, amounts, account links and the account-month shape.

Checks return small DataFrames (one row per test). ``enforce`` turns a FAIL
into an exception for pipelines that must stop on a broken contract.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.measures import sum_when


class ContractViolation(RuntimeError):
    """Raised by ``enforce`` when a check reports FAIL."""


def _result(ok):
    return F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL"))


def key_unique(df: DataFrame, key: str, name: str) -> DataFrame:
    """rows minus distinct non-null ids; null ids and repeats both violate."""
    a = df.agg(F.count(F.lit(1)).alias("rows_checked"), F.count_distinct(key).alias("_ids"))
    v = F.col("rows_checked") - F.col("_ids")
    return a.select(F.lit(name).alias("test_name"), _result(v == 0).alias("result"), "rows_checked",
                    v.alias("violations"))


def key_uniqueness_checks(items: list[tuple[DataFrame, str, str]]) -> DataFrame:
    return reduce(DataFrame.unionByName, [key_unique(*i) for i in items])


def nonnegative(df: DataFrame, col: str, name: str) -> DataFrame:
    """Violations = rows with a negative value, null over no rows, so an empty table fails."""
    a = df.agg(F.count(F.lit(1)).alias("rows_checked"), sum_when(F.col(col) < 0).alias("violations"))
    return a.select(F.lit(name).alias("test_name"), _result(F.coalesce(F.col("violations") == 0, F.lit(False)))
                    .alias("result"), "rows_checked", "violations")


def account_fk(child: DataFrame, accounts: DataFrame, name: str, key: str = "account_id") -> DataFrame:
    """Child rows (counted once per matching account row) and rows naming no account.

    Accounts are first counted per id, so the join is one-to-one and the
    fan-out is computed rather than materialised.
    """
    k = accounts.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_m"))
    j = child.select(key).join(k, F.col(key) == F.col("_k"), "left")
    a = j.agg(F.sum(F.coalesce(F.col("_m"), F.lit(1))).cast("bigint").alias("rows_checked"),
              sum_when(F.col("_m").isNull()).alias("violations"))
    return a.select(F.lit(name).alias("test_name"),
                    _result(F.coalesce(F.col("violations") == 0, F.lit(False))).alias("result"),
                    F.coalesce(F.col("rows_checked"), F.lit(0)).cast("bigint").alias("rows_checked"), "violations")


def account_fk_checks(items: list[tuple[DataFrame, str]], accounts: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, [account_fk(df, accounts, name) for df, name in items])


def golden_shape_checks(golden: DataFrame, accounts: DataFrame) -> DataFrame:
    """Row-count check of the account-month table and one completeness status per month."""
    months = golden.groupBy("month_start").agg(F.max("is_complete_month").alias("_c"),
                                                F.max("observed_through").alias("observed_through"),
                                                F.count(F.lit(1)).alias("_rows"))
    totals = months.agg(F.count(F.lit(1)).alias("_m"), F.sum("_rows").alias("_g"))
    acc = accounts.agg(F.count(F.lit(1)).alias("_a"))
    expected = F.col("_a") * F.col("_m")
    actual = F.coalesce(F.col("_g"), F.lit(0)).cast("bigint")
    count_row = totals.crossJoin(acc).select(
        F.lit("golden_account_month_row_count").alias("check"), F.lit(None).cast("date").alias("month_start"),
        F.lit(None).cast("date").alias("observed_through"), expected.cast("bigint").alias("expected_rows"),
        actual.alias("actual_rows"), _result(expected == actual).alias("result"))
    status_rows = months.select(
        F.lit("month_status").alias("check"), "month_start", "observed_through",
        F.lit(None).cast("bigint").alias("expected_rows"), F.lit(None).cast("bigint").alias("actual_rows"),
        F.when(F.col("_c") == 1, F.lit("FULL_MONTH")).otherwise(F.lit("MTD_INCOMPLETE")).alias("result"))
    return count_row.unionByName(status_rows)


def enforce(checks: DataFrame) -> DataFrame:
    """Raise ``ContractViolation`` when any check row reports FAIL; return the checks otherwise.

    Check results hold a handful of rows, so reading the failures is cheap.
    """
    failed = checks.filter(F.col("result") == "FAIL").collect()
    if failed:
        names = ", ".join(str(r[0]) for r in failed)
        raise ContractViolation(f"contract checks failed: {names}")
    return checks
