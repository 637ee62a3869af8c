"""The account-month table: one row per account row and observed month.

Each event load is first rolled up to (account_id, month_start) with partial
aggregation, so even the busiest account contributes at most one row per
month and task before the shuffle; only messages, whose ids are counted, are
dealt by account and month as they are. An account's active months then form one
value over all rollups, which is joined to the account row. Only after this join
does each account row get a row for every observed month, so the many rows of
months without activity are neither shuffled nor sorted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.functions.measures import any_flag, code_is, count_when
from arrears.operators.sizing import parts_for

KEYS = ["account_id", "month_start"]
MONEY_SUM = "decimal(28,2)"
#: Account rows that one task joins with their active months.
JOINED = 50_000


def data_horizon(dated: list[tuple[DataFrame, str]]) -> DataFrame:
    """One row: ``observed_through`` = greatest non-null date over the given (table, date column) pairs."""
    parts = [df.agg(F.max(F.col(c)).alias("d")) for df, c in dated]
    return reduce(DataFrame.unionByName, parts).agg(F.max("d").alias("observed_through"))


def observed_months(tables: list[DataFrame]) -> DataFrame:
    """Distinct non-null ``month_start`` over the given tables."""
    parts = [df.select("month_start").filter(F.col("month_start").isNotNull()).distinct() for df in tables]
    return reduce(DataFrame.unionByName, parts).distinct()


def _distinct(c: str) -> Column:
    """Distinct non-null values of a column with few of them: agents, vendors or campaigns.

    Each task sends one set for a group. ``count_distinct`` would send a row for every value, and for every column so counted.
    """
    return F.size(F.collect_set(c)).cast("bigint")


def targeting_rollup(t: DataFrame) -> DataFrame:
    ch = F.col("recommended_channel")
    # All dates of a group are in one month: a bit for each day counts them without a row for each.
    days = F.bit_count(F.bit_or(F.expr("shiftleft(1, day(target_date) - 1)")))
    return t.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("target_rows"),
        F.coalesce(days, F.lit(0)).cast("bigint").alias("targeted_days"),
        _distinct("campaign_id").alias("campaigns_targeted"),
        F.max("priority").alias("max_priority"),
        count_when(F.col("campaign_window_valid_flag") == 1).alias("valid_campaign_window_rows"),
        count_when(F.col("campaign_window_valid_flag") == 0).alias("invalid_campaign_window_rows"),
        count_when(F.col("static_target_rule_match_flag") == 1).alias("static_rule_match_rows"),
        count_when(F.col("static_target_rule_match_flag") == 0).alias("static_rule_mismatch_rows"),
        any_flag(code_is(ch, "VOICE")).alias("recommended_voice_flag"),
        any_flag(code_is(ch, "WHATSAPP")).alias("recommended_whatsapp_flag"),
        any_flag(code_is(ch, "SMS")).alias("recommended_sms_flag"),
        any_flag(code_is(ch, "FIELD")).alias("recommended_field_flag"))


def call_rollup(c: DataFrame) -> DataFrame:
    out, ans = code_is("direction", "OUTBOUND"), code_is("call_status", "ANSWERED")
    return c.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("calls_total"),
        count_when(out).alias("outbound_calls"),
        count_when(code_is("direction", "INBOUND")).alias("inbound_calls"),
        count_when(ans).alias("answered_calls"),
        count_when(out & ans).alias("answered_outbound_calls"),
        (F.sum("duration_sec").cast("double") / 60.0).alias("call_minutes"),
        _distinct("agent_id").alias("calling_agents"),
        _distinct("vendor_id").alias("calling_vendors"))


def whatsapp_rollup(w: DataFrame) -> DataFrame:
    e = "event_type"
    # An account can have any number of messages: dealt by group first, they are counted without another shuffle.
    return w.repartition(*KEYS).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("whatsapp_events"),
        F.count_distinct("message_id").alias("whatsapp_messages"),
        count_when(code_is(e, "SENT")).alias("whatsapp_sent"),
        count_when(code_is(e, "DELIVERED")).alias("whatsapp_delivered"),
        count_when(code_is(e, "READ")).alias("whatsapp_read"),
        count_when(code_is(e, "REPLIED")).alias("whatsapp_replied"),
        count_when(code_is(e, "PAYMENT_CLICK")).alias("whatsapp_payment_clicks"),
        count_when(code_is(e, "FAILED")).alias("whatsapp_failed"))


def sms_rollup(s: DataFrame) -> DataFrame:
    e = "event_type"
    # An account can have any number of messages: dealt by group first, they are counted without another shuffle.
    return s.repartition(*KEYS).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("sms_events"),
        F.count_distinct("message_id").alias("sms_messages"),
        count_when(code_is(e, "SENT")).alias("sms_sent"),
        count_when(code_is(e, "DELIVERED")).alias("sms_delivered"),
        count_when(code_is(e, "CLICKED")).alias("sms_clicked"),
        count_when(code_is(e, "FAILED")).alias("sms_failed"))


def field_rollup(f: DataFrame) -> DataFrame:
    o = "outcome"
    return f.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("field_visits"),
        count_when(code_is(o, "CONTACTED")).alias("field_contacted"),
        count_when(code_is(o, "PTP")).alias("field_ptp"),
        count_when(code_is(o, "PAID")).alias("field_paid"),
        count_when(code_is(o, "WRONG_ADDRESS")).alias("field_wrong_address"))


def ptp_rollup(p: DataFrame) -> DataFrame:
    s = "status"
    return p.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("ptp_count"),
        count_when(code_is(s, "KEPT")).alias("ptp_kept"),
        count_when(code_is(s, "BROKEN")).alias("ptp_broken"),
        count_when(code_is(s, "OPEN")).alias("ptp_open"),
        count_when(code_is(s, "CANCELLED")).alias("ptp_cancelled"),
        F.sum("promised_amount").cast(MONEY_SUM).alias("promised_amount"))


def payment_rollup(p: DataFrame) -> DataFrame:
    s = "payment_status"
    ok = code_is(s, "SUCCESS")
    return p.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("payment_events"),
        count_when(ok).alias("successful_payment_count"),
        F.coalesce(F.sum(F.when(ok, F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias("successful_recovery"),
        count_when(code_is(s, "FAILED")).alias("failed_payment_count"),
        count_when(code_is(s, "PENDING")).alias("pending_payment_count"),
        count_when(code_is(s, "REVERSED")).alias("reversed_payment_count"),
        any_flag(ok).alias("payer_flag"))


def complaint_rollup(c: DataFrame) -> DataFrame:
    return c.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("complaint_count"),
        count_when(code_is("severity", "HIGH", "CRITICAL")).alias("severe_complaint_count"),
        count_when(code_is("status", "OPEN", "INVESTIGATING")).alias("unresolved_complaint_count"))


# Rollup columns left null (not zero) when an account-month has no rows.
NULLABLE_MEASURES = {"max_priority"}


def complete_month() -> Column:
    """1 if the last day of ``month_start`` is not after ``observed_through``."""
    return F.when(F.last_day("month_start") <= F.col("observed_through"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def _active_months(rollups: list[DataFrame], parts: int) -> DataFrame:
    """Per account, ``_active``: a map from month to the measures of every rollup; no larger than the list of months.

    The rollups are put below each other, so one shuffle and one sort by account serve them all.
    """
    kinds = [T.StructType([f for f in r.schema.fields if f.name not in KEYS]) for r in rollups]
    rows = [r.filter(F.col("account_id").isNotNull() & F.col("month_start").isNotNull()).select(*KEYS, *[
        (F.struct(*kind.names) if i == own else F.lit(None).cast(kind)).alias(f"_{i}") for i, kind in enumerate(kinds)])
        for own, r in enumerate(rollups)]
    merged = (reduce(DataFrame.union, rows).repartition(parts, "account_id").groupBy(*KEYS)
              .agg(*[F.first(f"_{i}", ignorenulls=True).alias(f"_{i}") for i in range(len(rollups))]))
    measures = F.struct(*[f"_{i}" for i in range(len(rollups))])
    return merged.groupBy("account_id").agg(F.map_from_entries(F.collect_list(F.struct("month_start", measures))).alias("_active"))


def golden_account_month(dim: DataFrame, months: DataFrame, horizon: DataFrame,
                         rollups: list[DataFrame]) -> DataFrame:
    """Account rows x observed months with every rollup left-joined and zero-filled.

    ``months`` holds distinct first-of-month dates parsed from four-digit
    years, so it can never exceed 12 x 10,000 rows of one date (about 1 MB):
    broadcasting it is safe at any input size. ``horizon`` is one row.
    """
    parts = parts_for(dim, JOINED)
    out = dim.repartition(parts, "account_id").join(_active_months(rollups, parts), "account_id", "left")
    filled: list[Column] = []
    targeted = F.lit(0)
    for i, r in enumerate(rollups):
        for f in r.schema.fields:
            value = F.col("_active")[F.col("month_start")][f"_{i}"][f.name]
            if f.name == "target_rows":
                targeted = F.when(F.coalesce(value, F.lit(0)) > 0, F.lit(1)).otherwise(F.lit(0))
            if f.name in NULLABLE_MEASURES:
                filled.append(value.alias(f.name))
            elif f.name not in KEYS:
                filled.append(F.coalesce(value, F.lit(0).cast(f.dataType)).alias(f.name))
    out = out.crossJoin(F.broadcast(months)).crossJoin(F.broadcast(horizon))
    return out.select(
        "month_start", "account_id", "borrower_id", "loan_type", "principal_amount", "outstanding_amount", "dpd",
        "dpd_bucket", "risk_segment", "account_status", "account_timezone", "city", "state",
        "borrower_conflict_flag", complete_month().alias("is_complete_month"), "observed_through",
        targeted.cast("int").alias("targeted_flag"), *filled, F.col("_row_id").alias("account_row_id"))
