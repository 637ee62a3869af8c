"""Models on the account-month panel: payer propensity and the effect of new targeting.

Both start from the panel collapsed to one row per (account, month) - an
account id repeated in the master contributes once - and pair each month with
the account's next or previous month within the account's own rows, so the
panel is computed once and no window ever spans a whole table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.operators.storage import written

FEATURES = ["prior_avg_recovery", "prior_payer_rate", "prior_avg_calls", "dpd", "outstanding_amount",
            "targeted_days", "campaigns_targeted", "calls_total", "answered_outbound_calls",
            "whatsapp_payment_clicks", "ptp_count", "ptp_kept", "complaint_count", "payer_flag",
            "successful_recovery", "recommended_voice_flag", "recommended_whatsapp_flag", "recommended_field_flag"]


def _beside(column: str, months: int) -> Column:
    """``column`` of the same account in the month before (-1) or after (1), null if it has no row for it."""
    order = Window.partitionBy("account_id").orderBy("month_start")
    near = lambda c: F.lead(c, months).over(order)
    adjacent = F.col("account_id").isNotNull() & (near("month_start") == F.add_months("month_start", months))
    return F.when(adjacent, near(column))


def account_months(panel: DataFrame) -> DataFrame:
    """One row per (account, month): numeric features averaged over repeated account rows."""
    aggs = [F.avg(F.col(c).cast("double")).alias(c) for c in FEATURES if c not in ("payer_flag",)]
    return (panel.groupBy("account_id", "month_start")
            .agg(*aggs, F.max("payer_flag").cast("double").alias("payer_flag"),
                 F.max("targeted_flag").alias("targeted_flag"), F.max("newly_targeted_flag").alias("newly_targeted_flag"),
                 F.max("is_complete_month").alias("is_complete_month")))


def next_month_labels(am: DataFrame) -> DataFrame:
    """Attach ``label`` = payer flag of the same account in the following month (null if unknown)."""
    return am.withColumns({"label": _beside("payer_flag", 1), "_label_complete": _beside("is_complete_month", 1)})


def payer_propensity_model(panel: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> DataFrame:
    """Chance that a targeted account pays next month.

    Trains a logistic regression (Spark ML, distributed) on targeted
    account-months whose next month is complete, holding out the latest such
    month; scores every targeted account-month. Output: ``account_id``,
    ``month_start``, ``split`` (train / holdout / score), ``label`` (null when
    the next month is not yet complete) and ``payer_probability``.
    """
    # The next month decides the label whether or not the account is targeted again in it.
    am = next_month_labels(account_months(panel)).filter(F.col("targeted_flag") == 1)
    am = written(am.fillna(0.0, subset=[c for c in FEATURES]), "labelled-months")
    labelled = am.filter(F.col("label").isNotNull() & (F.col("_label_complete") == 1))
    holdout_month = labelled.agg(F.max("month_start").alias("h"))
    tagged = (am.crossJoin(F.broadcast(holdout_month))
              .withColumn("split", F.when(F.col("label").isNull() | (F.col("_label_complete") != 1), F.lit("score"))
                          .when(F.col("month_start") == F.col("h"), F.lit("holdout")).otherwise(F.lit("train")))
              .withColumn("label", F.when(F.col("_label_complete") == 1, F.col("label"))))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter,
                            standardization=True)
    fitted = Pipeline(stages=[assembler, lr]).fit(tagged.filter(F.col("split") == "train")).stages[-1]
    # A fitted model holds its session, which cannot go to tasks once any job has observed metrics; its weights can.
    z = F.lit(float(fitted.intercept))
    for name, weight in zip(FEATURES, fitted.coefficients.toArray()):
        z = z + F.lit(float(weight)) * F.col(name)
    return tagged.select("account_id", "month_start", "split", F.col("label").cast("int").alias("label"),
                         (1 / (1 + F.exp(-z))).alias("payer_probability"))


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the holdout month (distributed evaluation)."""
    h = (scored.filter((F.col("split") == "holdout") & F.col("label").isNotNull())
         .select(F.col("label").cast("double").alias("label"), F.col("payer_probability").alias("score")))
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(h)


def targeting_effect_estimate(panel: DataFrame) -> DataFrame:
    """Difference in differences of recovery around new targeting, per month and pooled.

    For each complete month m with a complete previous month: treated accounts
    are newly targeted in m (not targeted in m-1), controls are targeted in
    neither month. The estimate is the mean change in recovery of the treated
    minus that of the controls, with a two-sample standard error. The
    ``ALL`` row pools every month's account pairs.
    """
    am = account_months(panel).filter(F.col("is_complete_month") == 1)
    pairs = am.withColumns({"_prev_rec": _beside("successful_recovery", -1), "_prev_t": _beside("targeted_flag", -1)})
    grp = (F.when((F.col("targeted_flag") == 1) & (F.col("_prev_t") == 0), F.lit("treated"))
           .when((F.col("targeted_flag") == 0) & (F.col("_prev_t") == 0), F.lit("control")))
    d = written(pairs.withColumn("group", grp).filter(F.col("group").isNotNull())
                .select("month_start", "group", (F.col("successful_recovery") - F.col("_prev_rec")).alias("delta")),
                "recovery-changes")

    def summarise(df: DataFrame, keys: list) -> DataFrame:
        t, c = F.col("group") == "treated", F.col("group") == "control"
        return df.groupBy(*keys).agg(
            F.count(F.when(t, F.lit(1))).alias("treated_accounts"),
            F.count(F.when(c, F.lit(1))).alias("control_accounts"),
            F.avg(F.when(t, F.col("delta"))).alias("treated_change"),
            F.avg(F.when(c, F.col("delta"))).alias("control_change"),
            F.var_samp(F.when(t, F.col("delta"))).alias("_vt"),
            F.var_samp(F.when(c, F.col("delta"))).alias("_vc"))

    per_month = summarise(d, ["month_start"]).withColumn("scope", F.date_format("month_start", "yyyy-MM"))
    pooled = summarise(d, []).withColumn("month_start", F.lit(None).cast("date")).withColumn("scope", F.lit("ALL"))
    both = per_month.unionByName(pooled)
    se = F.sqrt(F.col("_vt") / F.col("treated_accounts") + F.col("_vc") / F.col("control_accounts"))
    return both.select("scope", "month_start", "treated_accounts", "control_accounts", "treated_change",
                       "control_change", (F.col("treated_change") - F.col("control_change")).alias("did_estimate"),
                       se.alias("std_error"))
