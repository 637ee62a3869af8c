"""Cleaners of the optional loads (SMS, field visits, call attempts, vendors, status history) on built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from arrears.plans import events, golden, masters, marts
from arrears.plans.staging import stage_table
from arrears.sources.raw import RAW_COLUMNS

TS = dt.datetime


def _raw(spark, table, rows):
    cols = ["_row_id"] + RAW_COLUMNS[table]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == '_row_id' else 'string'}" for c in cols))


def _accounts(spark):
    raw = _raw(spark, "raw_accounts", [
        (1, "A1", "B1", "HOME", "100.00", "50.00", "10", "HIGH", "ACTIVE", "2025-01-01 00:00:00", "UTC", "v1"),
        (2, "A2", "B2", "AUTO", "100.00", "50.00", "200", "NPA", "ACTIVE", "2025-01-01 00:00:00", "Asia/Kolkata", "v1")])
    return masters.clean_accounts(stage_table(raw, "raw_accounts"))


def test_sms_events_link_and_roll_up(spark):
    raw = _raw(spark, "raw_sms_events", [
        (1, "S1", "A1", "B1", "2026-03-31 20:00:00", "M1", "DELIVERED", "T1", "PR1"),
        (2, "S2", "A1", "BX", "2026-03-31 10:00:00", "M1", "clicked", "T1", "PR1"),
        (3, "S3", "A9", "B9", "2026-03-31 10:00:00", "M2", "SENT", "T1", "PR1"),
        (4, "S4", "A2", "B2", "bad-date", "M3", "FAILED", "T1", "PR1")])
    clean = events.clean_sms_events(stage_table(raw, "raw_sms_events"), _accounts(spark))
    rows = {r.sms_event_id: r for r in clean.collect()}
    assert set(rows) == {"S1", "S2", "S4"}
    assert rows["S1"].month_start == dt.date(2026, 4, 1) and rows["S2"].borrower_id_mismatch_flag == 1
    assert rows["S4"].event_at_ist is None
    roll = {(r.account_id, r.month_start): r for r in golden.sms_rollup(clean).collect()}
    a1 = roll[("A1", dt.date(2026, 3, 1))]
    assert a1.sms_events == 1 and a1.sms_clicked == 1 and a1.sms_messages == 1
    days = marts.interaction_account_days(clean.limit(0).select("account_id", "event_date_ist",
                                                                 clean["sms_event_id"].alias("call_status")),
                                          clean.limit(0).select("account_id", "event_date_ist",
                                                                clean["event_type"]),
                                          sms=clean)
    assert sorted((r.account_id, r.channel) for r in days.collect()) == [("A1", "SMS"), ("A1", "SMS")]


def test_field_visits_keep_geo_and_schedule(spark):
    raw = _raw(spark, "raw_field_visits", [
        (1, "F1", "A2", "B2", "2026-05-05 11:00:00", "G1", "HOME", "PAID", "19.000123", "72.5", "2026-05-05 09:00:00"),
        (2, "F2", "A2", "B2", "2026-05-06 11:00:00", "G1", "HOME", "WRONG_ADDRESS", "n/a", "", "")])
    clean = events.clean_field_visits(stage_table(raw, "raw_field_visits"), _accounts(spark))
    rows = {r.visit_id: r for r in clean.collect()}
    assert rows["F1"].latitude == Decimal("19.000123") and rows["F2"].latitude is None
    assert rows["F1"].scheduled_at == TS(2026, 5, 5, 9, 0)
    roll = golden.field_rollup(clean).first()
    assert roll.field_visits == 2 and roll.field_paid == 1 and roll.field_wrong_address == 1


def test_call_attempts_flag_links(spark):
    accounts = _accounts(spark)
    calls = spark.createDataFrame([("K1", "A1"), ("K2", "A2")], "call_id string, account_id string")
    raw = _raw(spark, "raw_call_attempts", [
        (1, "X1", "A1", "B1", "2026-01-01 10:00:00", "K1", "G1", "1", "V1", "CONNECTED"),
        (2, "X2", "A1", "B1", "2026-01-01 10:00:00", "K2", "G1", "2", "V1", "FAILED"),
        (3, "X3", "A2", "B2", "2026-01-01 10:00:00", "K404", "G1", "x", "V1", "FAILED")])
    out = {r.attempt_id: r for r in events.clean_call_attempts(stage_table(raw, "raw_call_attempts"), accounts,
                                                               calls).collect()}
    assert out["X1"].call_link_valid_flag == 1 and out["X2"].call_link_valid_flag == 0
    assert out["X3"].call_link_valid_flag == 0 and out["X3"].attempt_no is None


def test_vendors_and_status_history(spark):
    vend = _raw(spark, "raw_vendor_telephony", [(1, " V1 ", "Tel One", "VA1", "Asia/Kolkata", "ACTIVE", "v1")])
    assert masters.clean_vendors(stage_table(vend, "raw_vendor_telephony")).first().vendor_id == "V1"
    hist = _raw(spark, "raw_account_status_history", [
        (1, "Y1", "A1", "B1", "2026-02-01 10:00:00", "ACTIVE", "SYSTEM", "CORE", "2026-01-31 10:00:00"),
        (2, "Y2", "A1", "B1", "2026-02-01 10:00:00", "ACTIVE", "SYSTEM", "CORE", "2026-02-02 10:00:00")])
    out = {r.history_id: r for r in events.clean_account_status_history(
        stage_table(hist, "raw_account_status_history"), _accounts(spark)).collect()}
    assert out["Y1"].recorded_before_event_flag == 1 and out["Y2"].recorded_before_event_flag == 0
    assert out["Y1"].event_at_ist == TS(2026, 2, 1, 15, 30)
