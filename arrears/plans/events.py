"""Clean event tables: quarantined, deduplicated, linked to accounts and on the IST clock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.clock import SESSION_OFFSET_MINUTES, month_start, to_ist
from arrears.functions.measures import code_is
from arrears.operators.dedupe import keyed_versions, quarantine_list, surviving_copies
from arrears.operators.linking import link_accounts, link_to_parent
from arrears.operators.sizing import maybe_broadcast

LINKED = ["account_id", "source_borrower_id", "borrower_id", "event_at_raw", "event_at_ist", "event_date_ist",
          "month_start"]
ZONE = ["timezone_used", "timezone_inferred_flag"]

# Fields whose disagreement between copies of one id quarantines the id.
PAYMENT_CRITICAL = ["account_id", "event_at", "amount", "payment_status", "payment_method", "provider_id"]
CALL_CRITICAL = ["account_id", "event_at", "campaign_id", "direction", "vendor_id", "call_status", "duration_sec",
                 "timezone"]
WHATSAPP_CRITICAL = ["account_id", "event_at", "message_id", "event_type", "template_code", "provider_id"]


# ---------------------------------------------------------------- payments
def payment_versions(stg_payments: DataFrame) -> DataFrame:
    """Per payment id: conflict flag and best copy (reference present first, then latest load)."""
    return keyed_versions(stg_payments, "payment_id", PAYMENT_CRITICAL,
                          [F.col("payment_reference").isNotNull(), F.col("_row_id")])


def payment_conflicts(versions: DataFrame) -> DataFrame:
    return quarantine_list(versions, "payment_id")


def clean_payments(versions: DataFrame, accounts: DataFrame) -> DataFrame:
    linked = link_accounts(surviving_copies(versions), accounts, zone="account")
    return linked.select("payment_id", *LINKED, *ZONE, "payment_reference", "amount", "payment_status",
                         "payment_method", "provider_id", "borrower_id_mismatch_flag")


# ---------------------------------------------------------------- calls
def call_versions(stg_calls: DataFrame) -> DataFrame:
    """Per call id: conflict flag and best copy (agent present first, then latest load)."""
    return keyed_versions(stg_calls, "call_id", CALL_CRITICAL, [F.col("agent_id").isNotNull(), F.col("_row_id")])


def call_conflicts(versions: DataFrame) -> DataFrame:
    return quarantine_list(versions, "call_id")


def clean_calls(versions: DataFrame, accounts: DataFrame) -> DataFrame:
    linked = link_accounts(surviving_copies(versions), accounts, zone="event")
    return linked.select("call_id", *LINKED, "agent_id", "campaign_id", "direction", "vendor_id", "call_status",
                         "duration_sec", *ZONE, "borrower_id_mismatch_flag")


# ---------------------------------------------------------------- WhatsApp
def whatsapp_versions(stg_whatsapp: DataFrame) -> DataFrame:
    """Per WhatsApp event id: conflict flag and the latest loaded copy."""
    return keyed_versions(stg_whatsapp, "whatsapp_event_id", WHATSAPP_CRITICAL, [F.col("_row_id")])


def whatsapp_conflicts(versions: DataFrame) -> DataFrame:
    return quarantine_list(versions, "whatsapp_event_id")


def clean_whatsapp_events(versions: DataFrame, accounts: DataFrame) -> DataFrame:
    linked = link_accounts(surviving_copies(versions), accounts, zone="account")
    return linked.select("whatsapp_event_id", *LINKED, "message_id", "event_type", "template_code", "provider_id",
                         *ZONE, "borrower_id_mismatch_flag")


# ---------------------------------------------------------------- loads kept as delivered
def clean_promises_to_pay(stg_ptp: DataFrame, accounts: DataFrame) -> DataFrame:
    """Promises linked to accounts, account zone; repeated ptp ids stay."""
    linked = link_accounts(stg_ptp, accounts, zone="account")
    return linked.select("ptp_id", *LINKED, "agent_id", "promised_amount", "promised_date", "status", "source",
                         *ZONE, "borrower_id_mismatch_flag")


def clean_complaints(stg_complaints: DataFrame, accounts: DataFrame) -> DataFrame:
    """Complaints linked to accounts, account zone; ``resolution_at`` is not shifted."""
    linked = link_accounts(stg_complaints, accounts, zone="account")
    return linked.select("complaint_id", *LINKED, "complaint_type", "severity", "status", "source",
                         "resolution_at", *ZONE, "borrower_id_mismatch_flag")


def normalized_disposition(code: str = "disposition_code"):
    return F.when(code_is(code, "PTP", "PROMISE_TO_PAY"), F.lit("PTP")).otherwise(F.col(code))


def clean_call_dispositions(stg_dispositions: DataFrame, accounts: DataFrame, calls: DataFrame) -> DataFrame:
    """Dispositions linked to accounts, codes normalised, flagged when the call exists on the same account."""
    linked = link_accounts(stg_dispositions, accounts, zone="account", with_calendar=False)
    flagged = link_to_parent(linked, calls, "call_id", "account_id", "call_link_valid_flag")
    return flagged.select("disposition_id", "account_id", "source_borrower_id", "borrower_id", "event_at_raw",
                          "event_at_ist", "call_id", "agent_id",
                          F.col("disposition_code").alias("source_disposition_code"),
                          normalized_disposition().alias("normalized_disposition_code"), "disposition_version",
                          "call_link_valid_flag", "borrower_id_mismatch_flag")


def clean_sms_events(stg_sms: DataFrame, accounts: DataFrame) -> DataFrame:
    """SMS events linked to accounts, account zone; not deduplicated."""
    linked = link_accounts(stg_sms, accounts, zone="account")
    return linked.select("sms_event_id", *LINKED, "message_id", "event_type", "template_code", "provider_id",
                         *ZONE, "borrower_id_mismatch_flag")


def clean_field_visits(stg_visits: DataFrame, accounts: DataFrame) -> DataFrame:
    """Field visits linked to accounts, account zone; ``scheduled_at`` is not shifted."""
    linked = link_accounts(stg_visits, accounts, zone="account")
    return linked.select("visit_id", *LINKED, "agent_id", "visit_type", "outcome", "latitude", "longitude",
                         "scheduled_at", *ZONE, "borrower_id_mismatch_flag")


def clean_call_attempts(stg_attempts: DataFrame, accounts: DataFrame, calls: DataFrame) -> DataFrame:
    """Call attempts linked to accounts, flagged when the call exists on the same account."""
    linked = link_accounts(stg_attempts, accounts, zone="account")
    flagged = link_to_parent(linked, calls, "call_id", "account_id", "call_link_valid_flag")
    return flagged.select("attempt_id", *LINKED, "call_id", "agent_id", "attempt_no", "vendor_id",
                          "attempt_status", *ZONE, "call_link_valid_flag", "borrower_id_mismatch_flag")


def clean_account_status_history(stg_history: DataFrame, accounts: DataFrame) -> DataFrame:
    """Status history linked to accounts; flags rows recorded before the event they describe."""
    linked = link_accounts(stg_history, accounts, zone="account", with_calendar=False)
    before = F.when(F.col("recorded_at") < F.col("event_at"), F.lit(1)).otherwise(F.lit(0)).cast("int")
    return linked.select("history_id", "account_id", "source_borrower_id", "borrower_id", "event_at_raw",
                         "event_at_ist", "status", "changed_by", "source", "recorded_at", *ZONE,
                         before.alias("recorded_before_event_flag"), "borrower_id_mismatch_flag")


# ---------------------------------------------------------------- sessions and work lists
def clean_agent_sessions(stg_sessions: DataFrame) -> DataFrame:
    """Sessions on the IST clock (UTC and Kolkata only) with session hours; nothing dropped."""
    login_ist = to_ist("login_at", "timezone", SESSION_OFFSET_MINUTES)
    logout_ist = to_ist("logout_at", "timezone", SESSION_OFFSET_MINUTES)
    ok = F.col("login_at").isNotNull() & F.col("logout_at").isNotNull() & (F.col("logout_at") >= F.col("login_at"))
    hours = F.when(ok, F.timestamp_diff("SECOND", F.col("login_at"), F.col("logout_at")).cast("double") / 3600.0)
    return stg_sessions.select(
        "_row_id", "session_id", "agent_id", F.col("login_at").alias("login_at_raw"),
        F.col("logout_at").alias("logout_at_raw"), login_ist.alias("login_at_ist"), logout_ist.alias("logout_at_ist"),
        month_start(login_ist).alias("month_start"), "channel", "device_id", "timezone", hours.alias("session_hours"))


def static_rule_flag():
    """1/0 by the campaign's static target rule, null when not testable."""
    d = F.upper(F.col("target_definition"))
    dpd, risk = F.col("dpd"), F.upper(F.col("risk_segment"))

    def tri(cond, value):
        return F.when(value.isNull(), F.lit(None)).when(cond, F.lit(1)).otherwise(F.lit(0))

    return (F.when(d == "DPD>=30", tri(dpd >= 30, dpd))
            .when(d == "DPD>=60", tri(dpd >= 60, dpd))
            .when(d == "HIGH_RISK", tri(risk == "HIGH", risk))
            .when(d == "NPA", tri(risk == "NPA", risk))
            .cast("int"))


def clean_daily_targeting(stg_targeting: DataFrame, accounts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Work-list rows on known accounts, with campaign columns and window / rule checks.

    Campaigns are a fixed, small list and are broadcast once their size is
    checked; accounts are joined by key like every other event load.
    """
    acc = (accounts.filter(F.col("account_id").isNotNull())
           .select("account_id", "borrower_id", "dpd", "risk_segment"))
    camp = campaigns.filter(F.col("campaign_id").isNotNull()).select(
        F.col("campaign_id").alias("_cid"), "campaign_name", F.col("channel").alias("campaign_channel"),
        "strategy_version", F.col("start_at").alias("campaign_start_at"),
        F.col("end_at").alias("campaign_end_at"), "target_definition")
    t = stg_targeting.join(acc, "account_id", "inner")
    t = t.join(maybe_broadcast(camp), t["campaign_id"] == camp["_cid"], "left")
    in_window = ((F.col("target_date") >= F.to_date("campaign_start_at"))
                 & (F.col("target_date") <= F.to_date("campaign_end_at")))
    return t.select(
        "_row_id", "target_id", "account_id", "borrower_id", "campaign_id", "target_date",
        month_start("target_date").alias("month_start"), "priority", "recommended_channel",
        F.col("status").alias("targeting_status"), "campaign_name", "campaign_channel", "strategy_version",
        "campaign_start_at", "campaign_end_at", "target_definition",
        F.when(in_window, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("campaign_window_valid_flag"),
        static_rule_flag().alias("static_target_rule_match_flag"))
