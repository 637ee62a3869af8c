"""Metric marts over the clean tables and the account-month table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.clock import month_start, whole_months_between
from arrears.functions.measures import code_is, count_when, mean, safe_div
from arrears.operators.interval import conversion_within

MONEY_TOTAL = "decimal(38,2)"


def agent_hours_monthly(sessions: DataFrame) -> DataFrame:
    """Total non-negative session hours per IST month (null month kept)."""
    ok = F.col("session_hours").isNotNull() & (F.col("session_hours") >= 0)
    return sessions.filter(ok).groupBy("month_start").agg(F.sum("session_hours").alias("agent_hours"))


def monthly_recovery_kpis(golden: DataFrame, agent_hours: DataFrame) -> DataFrame:
    """Recovery, payer, targeting, contact, promise and productivity KPIs per month."""
    tgt = F.col("targeted_flag") == 1
    rec = F.col("successful_recovery")
    m = golden.groupBy("month_start").agg(
        F.max("is_complete_month").alias("is_complete_month"),
        F.max("observed_through").alias("observed_through"),
        F.count(F.lit(1)).alias("account_population"),
        F.sum(rec).cast(MONEY_TOTAL).alias("clean_successful_recovery"),
        F.sum("successful_payment_count").alias("successful_payment_count"),
        F.sum("payer_flag").cast("bigint").alias("unique_paying_accounts"),
        F.sum("targeted_flag").cast("bigint").alias("targeted_accounts"),
        F.sum(F.when(tgt, rec).otherwise(F.lit(0))).cast(MONEY_TOTAL).alias("recovery_from_targeted_accounts"),
        F.sum(F.when(tgt, F.col("payer_flag")).otherwise(F.lit(0))).alias("_targeted_payers"),
        F.sum(F.when(tgt, F.col("outstanding_amount")).otherwise(F.lit(0))).alias("_targeted_outstanding"),
        F.sum("answered_outbound_calls").alias("_answered_outbound"),
        F.sum("outbound_calls").alias("_outbound"),
        F.sum("ptp_count").alias("_ptp"),
        F.sum("ptp_kept").alias("_kept"),
        F.sum(F.col("ptp_kept") + F.col("ptp_broken")).alias("_kept_broken"),
        F.sum("complaint_count").alias("complaints"),
        F.sum("severe_complaint_count").alias("severe_complaints"))
    j = m.join(F.broadcast(agent_hours), "month_start", "left")
    return j.select(
        "month_start", F.col("is_complete_month").cast("int").alias("is_complete_month"), "observed_through",
        "account_population", "clean_successful_recovery", "successful_payment_count", "unique_paying_accounts",
        safe_div("clean_successful_recovery", "unique_paying_accounts").alias("recovery_per_paying_account"),
        "targeted_accounts", "recovery_from_targeted_accounts",
        safe_div("recovery_from_targeted_accounts", "targeted_accounts").alias("recovery_per_targeted_account"),
        safe_div("_targeted_payers", "targeted_accounts").alias("targeted_account_payer_conversion"),
        safe_div("recovery_from_targeted_accounts", "_targeted_outstanding").alias("targeted_balance_recovery_proxy"),
        safe_div("_answered_outbound", "_outbound").alias("contact_rate"),
        safe_div("_ptp", "targeted_accounts").alias("ptp_per_targeted_account"),
        safe_div("_kept", "_kept_broken").alias("ptp_kept_rate"),
        "agent_hours",
        safe_div("clean_successful_recovery", "agent_hours").alias("recovery_per_agent_hour"),
        F.lit(None).cast("decimal(18,6)").alias("rpc_rate"),
        F.lit("UNRELIABLE: disposition-to-call account linkage fails DQ checks").alias("rpc_metric_status"),
        F.lit(None).cast("decimal(18,6)").alias("cost_per_rupee_recovered"),
        F.lit("UNAVAILABLE: no reliable cost table supplied").alias("cost_metric_status"),
        "complaints", "severe_complaints")


def two_way_contacts(calls: DataFrame, whatsapp: DataFrame, sms: DataFrame | None = None,
                     visits: DataFrame | None = None) -> DataFrame:
    """Account, IST date and channel of every two-way contact."""
    parts = [
        calls.filter(code_is("call_status", "ANSWERED")).select(
            "account_id", F.col("event_date_ist").alias("interaction_date"), F.lit("VOICE").alias("channel")),
        whatsapp.filter(code_is("event_type", "READ", "REPLIED", "PAYMENT_CLICK")).select(
            "account_id", F.col("event_date_ist").alias("interaction_date"), F.lit("WHATSAPP").alias("channel")),
    ]
    if sms is not None:
        parts.append(sms.filter(code_is("event_type", "DELIVERED", "CLICKED")).select(
            "account_id", F.col("event_date_ist").alias("interaction_date"), F.lit("SMS").alias("channel")))
    if visits is not None:
        parts.append(visits.filter(code_is("outcome", "CONTACTED", "PTP", "PAID")).select(
            "account_id", F.col("event_date_ist").alias("interaction_date"), F.lit("FIELD").alias("channel")))
    u = reduce(DataFrame.unionByName, parts)
    return u.filter(F.col("interaction_date").isNotNull())


def interaction_account_days(calls: DataFrame, whatsapp: DataFrame, sms: DataFrame | None = None,
                             visits: DataFrame | None = None) -> DataFrame:
    """Distinct (account, IST date, channel) with a two-way contact."""
    return two_way_contacts(calls, whatsapp, sms, visits).distinct()


def channel_conversion_7d(interactions: DataFrame, payments: DataFrame, days: int = 7) -> DataFrame:
    """Per month and channel: share of contact days followed by a successful payment within ``days`` days."""
    ok = payments.filter(code_is("payment_status", "SUCCESS") & F.col("event_date_ist").isNotNull())
    per_day = conversion_within(interactions, ok, "account_id", "interaction_date", "event_date_ist", "amount",
                                days)
    return (per_day.groupBy(month_start("interaction_date").alias("month_start"), "channel")
            .agg(F.count(F.lit(1)).alias("account_interaction_days"),
                 F.sum("converted_7d").cast("bigint").alias("converted_account_interaction_days"),
                 F.sum("recovery_7d").cast(MONEY_TOTAL).alias("nonexclusive_recovery_7d"))
            .select("month_start", "channel", "account_interaction_days", "converted_account_interaction_days",
                    safe_div("converted_account_interaction_days", "account_interaction_days").alias("conversion_7d"),
                    "nonexclusive_recovery_7d", F.lit("DESCRIPTIVE / NON-EXCLUSIVE").alias("attribution_status")))


def _call_counts():
    out = code_is("direction", "OUTBOUND")
    return [F.count(F.lit(1)).alias("calls"), count_when(out).alias("outbound_calls"),
            count_when(out & code_is("call_status", "ANSWERED")).alias("answered_outbound_calls")]


def vendor_calling(calls: DataFrame) -> DataFrame:
    """Calls, contact rate and mean duration per month and vendor."""
    return (calls.groupBy("month_start", "vendor_id")
            .agg(*_call_counts(), mean("duration_sec").alias("avg_duration_sec"))
            .select("month_start", "vendor_id", "calls", "outbound_calls", "answered_outbound_calls",
                    safe_div("answered_outbound_calls", "outbound_calls").alias("contact_rate"),
                    "avg_duration_sec"))


def calling_hour(calls: DataFrame) -> DataFrame:
    """Calls and contact rate per month and IST hour of day."""
    return (calls.filter(F.col("event_at_ist").isNotNull())
            .groupBy("month_start", F.hour("event_at_ist").alias("hour_ist"))
            .agg(*_call_counts())
            .select("month_start", "hour_ist", "calls", "outbound_calls", "answered_outbound_calls",
                    safe_div("answered_outbound_calls", "outbound_calls").alias("contact_rate")))


def tenure_bucket(joined: str = "joined_at", at: str = "event_at_ist"):
    months = whole_months_between(F.col(joined), F.col(at))
    return (F.when(F.col(joined).isNull(), F.lit("UNKNOWN"))
            .when(months < 3, F.lit("<3M")).when(months < 6, F.lit("3-5M"))
            .when(months < 12, F.lit("6-11M")).otherwise(F.lit("12M+")))


AGENT_COLUMNS = ["employee_code", "agent_name", "team", "master_vendor_id", "joined_at", "agent_conflict_flag"]


def agent_calling(calls: DataFrame, agents: DataFrame) -> DataFrame:
    """Calls and contact rate per month, agent and tenure at call time.

    The agent master holds one row per agent id, so the left join never
    multiplies calls; it is a small dimension that Spark broadcasts by
    measured size.
    """
    a = agents.select(F.col("agent_id").alias("_aid"), "employee_code", "agent_name", "team",
                      F.col("vendor_id").alias("master_vendor_id"), "joined_at", "agent_conflict_flag")
    j = calls.join(a, calls["agent_id"] == a["_aid"], "left").withColumn("tenure_bucket", tenure_bucket())
    return (j.groupBy("month_start", "agent_id", "tenure_bucket")
            .agg(*[F.first(c).alias(c) for c in AGENT_COLUMNS], *_call_counts())
            .select("month_start", "agent_id", *AGENT_COLUMNS, "tenure_bucket", "calls", "outbound_calls",
                    "answered_outbound_calls",
                    safe_div("answered_outbound_calls", "outbound_calls").alias("contact_rate")))


def agent_calling_evidence(agent_mart: DataFrame) -> DataFrame:
    label = (F.when(F.col("agent_conflict_flag") == 1, F.lit("LOW-CONFIDENCE: AGENT MASTER CONFLICT"))
             .otherwise(F.lit("CORRELATION")))
    return agent_mart.withColumn("evidence_level", label)


def call_count_bucket(c: str = "calls_total"):
    x = F.col(c)
    return (F.when(x == 0, F.lit("0")).when(x == 1, F.lit("1")).when(x == 2, F.lit("2"))
            .when(x.between(3, 5), F.lit("3-5")).when(x.between(6, 10), F.lit("6-10")).otherwise(F.lit("11+")))


def attempt_frequency(golden: DataFrame) -> DataFrame:
    """Payer rate, recovery and complaint rate per month by monthly call-count bucket."""
    return (golden.groupBy("month_start", call_count_bucket().alias("monthly_call_frequency_bucket"))
            .agg(F.count(F.lit(1)).alias("accounts"), mean("payer_flag").alias("payer_rate"),
                 mean("successful_recovery").alias("recovery_per_account"),
                 mean(F.when(F.col("complaint_count") > 0, 1).otherwise(0)).alias("complaint_account_rate")))


# Evidence labels attached to the descriptive marts: how far each may be read causally.
CONVERSION_EVIDENCE = "CORRELATION / NON-EXCLUSIVE ATTRIBUTION"
VENDOR_EVIDENCE = "STRONG DESCRIPTIVE EVIDENCE FOR CONTACT RATE; NOT RECOVERY CAUSALITY"
HOUR_EVIDENCE = "STRONG DESCRIPTIVE EVIDENCE FOR CONTACT RATE; NOT CAUSAL RECOVERY"
FREQUENCY_EVIDENCE = "CORRELATION; SUSCEPTIBLE TO SELECTION BIAS"

# Report order of the monthly call-count buckets.
FREQUENCY_BUCKET_ORDER = ["0", "1", "2", "3-5", "6-10", "11+"]


def with_evidence(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn("evidence_level", F.lit(label))


def channel_conversion_evidence(conversion: DataFrame) -> DataFrame:
    return with_evidence(conversion, CONVERSION_EVIDENCE).orderBy("month_start", "channel")


def vendor_calling_evidence(vendor: DataFrame) -> DataFrame:
    return with_evidence(vendor, VENDOR_EVIDENCE).orderBy(F.col("month_start"), F.col("contact_rate").desc())


def calling_hour_evidence(hourly: DataFrame) -> DataFrame:
    return with_evidence(hourly, HOUR_EVIDENCE).orderBy("month_start", "hour_ist")


def attempt_frequency_evidence(frequency: DataFrame) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(b) for b in FREQUENCY_BUCKET_ORDER]),
                             F.col("monthly_call_frequency_bucket"))
    return with_evidence(frequency, FREQUENCY_EVIDENCE).orderBy(F.col("month_start"), order)
