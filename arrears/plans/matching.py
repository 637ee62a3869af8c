"""A comparison group for newly targeted accounts: for each, a similar account that was not.

The chance of being newly targeted is learned from what was known of an
account before. Accounts with nearly the same chance are alike on average
in all these characteristics, so they can be matched by this one number.

Chances are kept on a grid. The number of accounts on each grid point is a
table of fixed size, and from it follows how many accounts of each point are matched
with which other point, nearest first. Accounts only need their place in the
order of their point, and pairs come from one join by place: busy grid points
cost no more than others, and no account is compared with all others.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.measures import safe_div
from arrears.operators.storage import written
from arrears.plans.claim import COMPARE_MONTH, _d

NUMBERS = ["dpd", "outstanding_amount", "prior_payer_rate", "prior_avg_recovery", "prior_avg_calls"]
CODES = ["risk_segment", "loan_type"]
OUTCOMES = ["successful_recovery", "payer_flag"]
#: The model knows this many of the most frequent values of a code; rarer ones count as one value.
LEVELS = 50
#: Chances are multiples of 1 / GRID. A power of two keeps their differences exact.
GRID = 8192
FARTHEST = 0.01
#: Accounts of one grid point that one task puts in order.
ORDERED = 1_000_000


def accounts_to_match(panel: DataFrame, month=COMPARE_MONTH) -> DataFrame:
    """Accounts of a complete month with ``treated`` (1: newly targeted), one row each: that of the latest account row."""
    columns = ["newly_targeted_flag", *NUMBERS, *CODES, *OUTCOMES]
    rows = panel.filter((F.col("month_start") == F.lit(_d(month))) & (F.col("is_complete_month") == 1) & F.col("account_id").isNotNull())
    latest = rows.groupBy("account_id").agg(F.max_by(F.struct(*columns), "account_row_id").alias("_latest"))
    return latest.select("account_id", F.col("_latest.newly_targeted_flag").alias("treated"),
                         *[F.col(f"_latest.{c}").cast("double").alias(c) for c in NUMBERS + OUTCOMES],
                         *[F.upper(f"_latest.{c}").alias(c) for c in CODES])


def _levels(accounts: DataFrame) -> list[tuple[str, str]]:
    """The most frequent values of each code, as (column, value)."""
    found = accounts.select(F.inline(F.array(*[F.struct(F.lit(c).alias("code"), F.col(c).alias("value")) for c in CODES])))
    nr = F.row_number().over(Window.partitionBy("code").orderBy(F.desc("count"), "value"))
    return sorted((r.code, r.value) for r in found.dropna().groupBy("code", "value").count().withColumn("nr", nr).filter(F.col("nr") <= LEVELS).collect())


def treatment_chance(accounts: DataFrame) -> Column:
    """The chance of being treated as an expression of the account's characteristics, by logistic regression.

    Missing numbers count as the mean, with a weight of their own. If all accounts are treated or none is, their share is the chance of each.
    """
    known = accounts.agg(F.count("*").alias("n"), F.sum("treated").alias("treated"), *[F.avg(c).alias(f"{c}_mean") for c in NUMBERS],
                         *[F.stddev_pop(c).alias(f"{c}_spread") for c in NUMBERS]).first()
    if known.treated in (None, 0, known.n):
        return F.lit(1.0 if known.treated else 0.0)
    features = [F.coalesce((F.col(c) - F.lit(known[f"{c}_mean"])) / F.lit(known[f"{c}_spread"]), F.lit(0.0)) for c in NUMBERS
                if known[f"{c}_spread"]]
    features += [F.col(c).isNull().cast("double") for c in NUMBERS + CODES]
    features += [F.coalesce((F.col(c) == F.lit(v)).cast("double"), F.lit(0.0)) for c, v in _levels(accounts)]
    model = LogisticRegression(labelCol="treated", regParam=1e-6).fit(accounts.select("treated", array_to_vector(F.array(*features)).alias("features")))
    z = F.lit(float(model.intercept))
    for feature, weight in zip(features, model.coefficients.toArray()):
        z = z + F.lit(float(weight)) * feature
    return 1 / (1 + F.exp(-z))


def _shares(treated: np.ndarray, controls: np.ndarray, farthest: int) -> list[tuple[int, int, int, int, int]]:
    """How many treated accounts of a grid point take controls of which: point, first place, their number, the controls' point and first place.

    Nearer points come first. Afterwards no treated account is left that has an unused control within ``farthest`` points.
    """
    used = np.zeros_like(treated), np.zeros_like(controls)
    out, points = [], np.arange(len(treated))
    for step in sorted(range(-farthest, farthest + 1), key=lambda s: (abs(s), s)):
        own = points[max(0, -step):len(points) - max(0, step)]
        take = np.minimum(treated[own] - used[0][own], controls[own + step] - used[1][own + step])
        own, take = own[take > 0], take[take > 0]
        out += zip(own.tolist(), used[0][own].tolist(), take.tolist(), (own + step).tolist(), used[1][own + step].tolist())
        used[0][own] += take
        used[1][own + step] += take
    return out


def match_controls(accounts: DataFrame, farthest: float = FARTHEST) -> DataFrame:
    """``account_id`` and ``score`` of each treated account, ``control_account_id`` and ``control_score`` of the control matched with it.

    ``accounts`` has ``account_id`` (unique), ``treated`` and ``score``, the chance from 0 to 1 in steps of 1 / ``GRID``. A control is
    used once. A treated account has none (null) only if no unused one is within ``farthest``.
    """
    spark = accounts.sparkSession
    point = (F.col("score") * GRID).cast("int").alias("point")
    counts = accounts.groupBy("treated", point).count().toPandas()  # at most two rows for each grid point
    sizes = np.zeros((2, GRID + 1), np.int64)
    sizes[counts["treated"].to_numpy(int), counts["point"].to_numpy(int)] = counts["count"]
    shares = spark.createDataFrame(_shares(sizes[1], sizes[0], math.floor(farthest * GRID)),
                                   "point int, first long, taken long, control_point int, control_first long")
    parts = int(sizes.max()) // ORDERED + 1
    # The place within a grid point: accounts in earlier parts of it, and the place within the part.
    group = ["treated", "point", "part"]
    order = F.xxhash64(F.lit(11), "account_id")
    dealt = accounts.select("account_id", "treated", "score", point, F.pmod(order, F.lit(parts)).alias("part"))
    earlier = Window.partitionBy("treated", "point").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy(*group).count().select(*group, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy(*group).orderBy(order, "account_id")) - 1
    placed = dealt.join(before, group).withColumn("place", place)
    treated, controls = placed.filter("treated = 1").alias("t"), placed.filter("treated = 0")
    in_share = (F.col("t.point") == F.col("s.point")) & (F.col("place") >= F.col("first")) & (F.col("place") < F.col("first") + F.col("taken"))
    asked = treated.join(F.broadcast(shares.alias("s")), in_share, "left").select(  # a share uses up a grid point, so there are few
        "account_id", "score", "control_point", (F.col("control_first") + F.col("place") - F.col("first")).alias("control_place"))
    offered = controls.select(F.col("point").alias("control_point"), F.col("place").alias("control_place"),
                              F.col("account_id").alias("control_account_id"), F.col("score").alias("control_score"))
    return asked.join(offered, ["control_point", "control_place"], "left").select("account_id", "control_account_id", "score", "control_score")


def scored_accounts(panel: DataFrame, month=COMPARE_MONTH) -> DataFrame:
    """``accounts_to_match`` with ``score``, written once for the steps that follow."""
    accounts = written(accounts_to_match(panel, month), "accounts-to-match")
    return written(accounts.withColumn("score", F.round(treatment_chance(accounts) * GRID) / GRID), "scored-accounts")


def matching_balance(accounts: DataFrame, pairs: DataFrame) -> DataFrame:
    """How alike treated accounts and others are, before and after matching, and what they paid.

    A row for each number, each frequent value of a code (as a share of accounts) and each outcome: means of the treated and of all others, of the
    treated that have a control and of these controls, and both differences in standard deviations of all accounts. Missing numbers are left out. For
    outcomes, the difference of the last two means estimates the effect of targeting.
    """
    values = [("characteristic", c, F.col(c)) for c in NUMBERS] + [("outcome", c, F.col(c)) for c in OUTCOMES]
    values += [("characteristic", f"{c}={v}", F.coalesce((F.col(c) == F.lit(v)).cast("double"), F.lit(0.0))) for c, v in _levels(accounts)]
    matched = pairs.filter("control_account_id is not null").select(F.explode(F.array("account_id", "control_account_id")).alias("account_id"), F.lit(True).alias("matched"))
    rows = accounts.join(matched, "account_id", "left").select("treated", "matched", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(name).alias("measure"), value.cast("double").alias("value")) for kind, name, value in values])))
    mean = lambda treated, *more: F.avg(F.when((F.col("treated") == treated) & F.coalesce(*more, F.lit(not more)), F.col("value")))
    means = rows.groupBy("kind", "measure").agg(mean(1).alias("treated_mean"), mean(0).alias("others_mean"), mean(1, "matched").alias("matched_treated_mean"),
                                                mean(0, "matched").alias("matched_control_mean"), F.stddev_pop("value").alias("_spread"))
    apart = lambda a, b: safe_div(F.col(a) - F.col(b), "_spread")
    return means.withColumns({"difference_before": apart("treated_mean", "others_mean"),
                              "difference_after": apart("matched_treated_mean", "matched_control_mean")}).drop("_spread")
