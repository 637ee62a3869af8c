"""Typed staging tables: one trimmed, typed row per raw row.

Each raw load has a spec naming the kind of every business column. Anything
not named is text. Staging never drops, joins or deduplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from arrears.operators.staging import stage
from arrears.sources.raw import RAW_COLUMNS

# Non-text columns per raw load; every other business column is trimmed text.
TYPED_COLUMNS: dict[str, dict[str, str]] = {
    "raw_borrowers": {"created_at": "timestamp", "updated_at": "timestamp"},
    "raw_accounts": {"principal_amount": "money", "outstanding_amount": "money", "dpd": "integer",
                     "opened_at": "timestamp"},
    "raw_agents": {"joined_at": "timestamp", "updated_at": "timestamp"},
    "raw_agent_sessions": {"login_at": "timestamp", "logout_at": "timestamp"},
    "raw_campaigns": {"start_at": "timestamp", "end_at": "timestamp"},
    "raw_daily_targeting": {"target_date": "date", "priority": "integer"},
    "raw_calls": {"event_at": "timestamp", "duration_sec": "integer"},
    "raw_call_attempts": {"event_at": "timestamp", "attempt_no": "integer"},
    "raw_call_dispositions": {"event_at": "timestamp"},
    "raw_whatsapp_events": {"event_at": "timestamp"},
    "raw_sms_events": {"event_at": "timestamp"},
    "raw_field_visits": {"event_at": "timestamp", "scheduled_at": "timestamp", "latitude": "geo",
                         "longitude": "geo"},
    "raw_promises_to_pay": {"event_at": "timestamp", "promised_amount": "money", "promised_date": "timestamp"},
    "raw_payments": {"event_at": "timestamp", "amount": "money"},
    "raw_vendor_telephony": {},
    "raw_complaints": {"event_at": "timestamp", "resolution_at": "timestamp"},
    "raw_account_status_history": {"event_at": "timestamp", "recorded_at": "timestamp"},
}


def stage_spec(table: str) -> dict[str, str]:
    """Full staging spec of a raw load, in delivery order."""
    typed = TYPED_COLUMNS[table]
    return {c: typed.get(c, "string") for c in RAW_COLUMNS[table]}


def stage_table(raw: DataFrame, table: str) -> DataFrame:
    """Stage a raw load: ``_row_id`` then every business column trimmed and typed."""
    return stage(raw, stage_spec(table))
