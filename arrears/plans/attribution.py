"""Reports that link payments to what came before them: promises, contacts and account status."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.clock import month_start
from arrears.functions.measures import code_is, safe_div
from arrears.operators.asof import as_of
from arrears.operators.storage import written

MONEY_SUM = "decimal(28,2)"
MONEY_TOTAL = "decimal(38,2)"


def promise_fulfilment(promises: DataFrame, payments: DataFrame) -> DataFrame:
    """Per dated promise: what the account paid from the promise to its due date, and whether the status agrees.

    A payment counts for every promise whose period it falls in, once each. A
    repeated account row may put copies of one payment on two neighbouring days;
    it counts when either day lies in the period. Payments are summed per account
    and day first, so a promise meets one row for each paid day at most.
    """
    days = (payments.filter(code_is("payment_status", "SUCCESS") & F.col("event_date_ist").isNotNull())
            .groupBy("account_id", "payment_id")
            .agg(F.min("event_date_ist").alias("_first"), F.max("event_date_ist").alias("_last"),
                 F.max("amount").alias("_amount"))
            .groupBy("account_id", "_first", "_last").agg(F.sum("_amount").alias("_amount")))
    dated = (promises.filter(F.col("event_date_ist").isNotNull() & F.col("promised_date").isNotNull())
             .select("ptp_id", "account_id", "agent_id", "status", F.col("event_date_ist").alias("promise_date"),
                     F.to_date("promised_date").alias("due_date"), "promised_amount"))
    period = ["account_id", "promise_date", "due_date"]
    paid = (dated.select(*period).distinct().join(days, "account_id")
            .filter((F.col("_first") <= F.col("due_date")) & (F.col("_last") >= F.col("promise_date")))
            .groupBy(*period).agg(F.sum("_amount").alias("_paid")))
    horizon = payments.agg(F.max("event_date_ist").alias("_latest"))  # one row
    outcome = F.when(F.col("promised_amount") > 0,
                     F.when(F.col("paid_amount") >= F.col("promised_amount"), "FULL")
                     .when(F.col("due_date") >= F.col("_latest"), "NOT_DUE")
                     .when(F.col("paid_amount") > 0, "PARTIAL").otherwise("NONE"))
    met = F.when(F.col("outcome") == "FULL", 1).when(F.col("outcome").isin("PARTIAL", "NONE"), 0)
    agrees = F.when(code_is("status", "KEPT"), met).when(code_is("status", "BROKEN"), 1 - met)
    return (dated.join(paid, period, "left").crossJoin(F.broadcast(horizon))
            .withColumn("paid_amount", F.coalesce("_paid", F.lit(0)).cast(MONEY_SUM))
            .withColumn("outcome", outcome)
            .select("ptp_id", "account_id", "agent_id", "status", "promise_date", "due_date", "promised_amount",
                    "paid_amount", "outcome", agrees.cast("int").alias("status_agrees_flag")))


def last_touch_recovery(contacts: DataFrame, payments: DataFrame, days: int = 7) -> DataFrame:
    """Per month and channel: successful payments credited to the last contact up to ``days`` days before.

    ``contacts`` has a row per account, ``interaction_date`` and channel.
    Channels of the same last day share a payment equally; without such a day
    the channel is NONE. Each paid day looks up its ``days + 1`` possible contact dates by key.
    """
    paid = (payments.filter(code_is("payment_status", "SUCCESS") & F.col("event_date_ist").isNotNull())
            .groupBy("account_id", F.col("event_date_ist").alias("_day"))
            .agg(F.count(F.lit(1)).alias("_payments"), F.coalesce(F.sum("amount"), F.lit(0)).alias("_amount")))
    touched = contacts.groupBy("account_id", "interaction_date").agg(F.collect_set("channel").alias("_channels"))
    dates = F.explode(F.sequence(F.date_sub("_day", days), F.col("_day")))
    when_touched = F.when(F.col("_channels").isNotNull(), F.col("interaction_date"))
    last = (paid.withColumn("interaction_date", dates).join(touched, ["account_id", "interaction_date"], "left")
            .groupBy("account_id", "_day", "_payments", "_amount")
            .agg(F.max_by("_channels", when_touched).alias("_channels"))
            .withColumn("_channels", F.coalesce("_channels", F.array(F.lit("NONE")))))
    part = F.lit(1.0) / F.size("_channels")
    return (last.select(month_start("_day").alias("month_start"), F.explode("_channels").alias("channel"),
                        (F.col("_payments") * part).alias("_payments"),
                        (F.col("_amount").cast("double") * part).alias("_amount"))
            .groupBy("month_start", "channel")
            .agg(F.sum("_payments").alias("credited_payments"), F.sum("_amount").alias("credited_recovery"))
            .withColumn("recovery_share", safe_div("credited_recovery", F.sum("credited_recovery").over(
                Window.partitionBy("month_start")))))


def recovery_by_status_at_payment(payments: DataFrame, history: DataFrame) -> DataFrame:
    """Per month: successful payments by the status the account had at that time.

    The latest status not after the payment counts (the later loaded row
    wins at equal times). Payments before the first status, or without a time, count as NO_HISTORY.
    """
    statuses = history.select("account_id", F.col("event_at").alias("event_at_raw"), F.upper("status").alias("account_status"), "_row_id")
    paid = payments.filter(code_is("payment_status", "SUCCESS")).select("account_id", "event_at_raw", "month_start", "amount")
    return (as_of(paid, statuses, "account_id", "event_at_raw", "account_status", "_row_id")
            .groupBy("month_start", F.coalesce("account_status", F.lit("NO_HISTORY")).alias("account_status"))
            .agg(F.count(F.lit(1)).alias("payments"), F.count_distinct("account_id").alias("paying_accounts"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_TOTAL).alias("recovery")))


def _journeys(contacts: DataFrame, payments: DataFrame) -> DataFrame:
    """``account_id``, ``paid_on`` (null: unpaid), ``amount`` and ``path``, the channels before the payment in order (may be empty).

    An account has at most one contact for each day and channel, so its journeys stay small however busy it is.
    """
    paid = (payments.filter(code_is("payment_status", "SUCCESS") & F.col("event_date_ist").isNotNull())
            .groupBy("account_id", F.col("event_date_ist").alias("day")).agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("amount")))
    touched = contacts.filter(F.col("interaction_date").isNotNull()).select(
        "account_id", F.col("interaction_date").alias("day"), "channel").distinct()
    no_channel, no_amount = F.lit(None).cast("string").alias("channel"), F.lit(None).cast(paid.schema["amount"].dataType).alias("amount")
    rows = paid.select("account_id", "day", no_channel, "amount").union(touched.select("account_id", "day", "channel", no_amount))
    ahead = Window.partitionBy("account_id").orderBy("day").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    return (rows.withColumn("paid_on", F.min(F.when(F.col("amount").isNotNull(), F.col("day"))).over(ahead))
            .groupBy("account_id", "paid_on").agg(
                F.sum("amount").alias("amount"),
                F.array_sort(F.collect_list(F.when(F.col("channel").isNotNull(), F.struct("day", "channel")))).alias("path"))
            .withColumn("path", F.col("path.channel")))


def _chance_to_pay(steps: dict[tuple[str, str], int], without: str | None = None) -> float:
    """Probability to get from START to PAID by the shares of steps; those into channel ``without`` lead nowhere."""
    states = sorted({a for a, _ in steps})
    if "START" not in states:
        return 0.0
    at = {s: i for i, s in enumerate(states)}
    moves, paid, total = np.eye(len(states)), np.zeros(len(states)), np.zeros(len(states))
    for (a, _), n in steps.items():
        total[at[a]] += n
    for (a, b), n in steps.items():
        if b == "PAID":
            paid[at[a]] += n / total[at[a]]
        elif b != "UNPAID" and b != without:
            moves[at[a], at[b]] -= n / total[at[a]]
    return float(np.linalg.solve(moves, paid)[at["START"]])


def channel_path_attribution(contacts: DataFrame, payments: DataFrame) -> DataFrame:
    """Per channel: its journeys, the share of paid journeys that would be lost without it, and recovery credited by that share.

    A journey holds an account's contacts since its last paid day, up to the next one. NONE stands for paid days without
    contacts; credits and NONE add up to all recovery.
    """
    journeys = written(_journeys(contacts, payments), "journeys")
    end = F.when(F.col("paid_on").isNotNull(), "PAID").otherwise("UNPAID")
    walked = F.concat(F.array(F.lit("START")), "path", F.array(end))
    steps = (journeys.filter(F.size("path") > 0).select(walked.alias("walked"))
             .select(F.explode(F.arrays_zip(F.expr("slice(walked, 1, size(walked) - 1)").alias("a"), F.expr("slice(walked, 2, size(walked) - 1)").alias("b"))).alias("step"))
             .groupBy("step.a", "step.b").count().collect())  # a row for each pair of channels at most
    steps = {(r.a, r.b): r["count"] for r in steps}
    chance = _chance_to_pay(steps)
    effects = {c: 1 - _chance_to_pay(steps, c) / chance if chance else 0.0 for c in sorted({a for a, _ in steps} - {"START"})}
    total = sum(effects.values())
    spark = payments.sparkSession
    weights = spark.createDataFrame([(c, e, e / total if total else 0.0) for c, e in effects.items()],
                                    "channel string, removal_effect double, _part double")
    met = journeys.select(F.explode(F.array_distinct("path")).alias("channel")).groupBy("channel").agg(F.count(F.lit(1)).alias("journeys"))
    amount = journeys.filter(F.size("path") > 0).agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("_amount"))  # one row
    credited = (met.join(F.broadcast(weights), "channel").crossJoin(F.broadcast(amount))
                .select("channel", "journeys", "removal_effect", (F.col("_amount") * F.col("_part")).alias("credited_recovery")))
    alone = journeys.filter(F.size("path") == 0).groupBy(F.lit("NONE").alias("channel")).agg(
        F.count(F.lit(1)).alias("journeys"), F.lit(None).cast("double").alias("removal_effect"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("credited_recovery"))
    return credited.union(alone)
