"""Operators on small hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears import reports
from arrears.functions.parse import parse_date, parse_integer, parse_money, parse_timestamp
from arrears.operators.components import connected_components
from arrears.operators.dedupe import keyed_versions, quarantine_list, surviving_copies
from arrears.operators.interval import conversion_within
from arrears.operators.linking import link_accounts
from arrears.operators.survivorship import survive_master
from arrears.plans import checks
from arrears.plans.activity import top_called_accounts
from arrears.plans.claim import fixed_mix_decomposition
from arrears.plans.events import PAYMENT_CRITICAL, clean_payments, payment_versions
from arrears.plans.masters import clean_accounts
from arrears.plans.scenarios import investment_scenarios
from arrears.plans.tables import tables_for
from arrears.sources.raw import RAW_COLUMNS, raw_schema

TS = dt.datetime


def test_parsers_accept_exact_layouts_only(spark):
    rows = [(" 2026-07-31 20:00:00 ",), ("2026-02-30 10:00:00",), ("2026-1-5 10:00:00",), ("",), (None,),
            ("2026-07-31",), ("31-07-2026 20:00:00",)]
    df = spark.createDataFrame(rows, "v string").select(parse_timestamp("v").alias("t"), parse_date("v").alias("d"))
    got = [(r.t, r.d) for r in df.collect()]
    assert got == [(TS(2026, 7, 31, 20, 0), None), (None, None), (None, None), (None, None), (None, None),
                   (None, dt.date(2026, 7, 31)), (None, None)]


def test_money_and_integer_parsing(spark):
    rows = [(" 12 ",), ("NA",), ("1,234.50",), ("-5",), ("12.345",), ("12.3",), ("",), ("99999999999999999999",)]
    df = spark.createDataFrame(rows, "v string").select(parse_money("v").alias("m"), parse_integer("v").alias("i"))
    got = [(r.m, r.i) for r in df.collect()]
    assert got == [(Decimal("12.00"), 12), (None, None), (None, None), (Decimal("-5.00"), -5), (None, None),
                   (Decimal("12.30"), None), (None, None), (None, None)]


PAY_SCHEMA = ("_row_id bigint, payment_id string, account_id string, borrower_id string, event_at timestamp_ntz, "
              "payment_reference string, amount decimal(18,2), payment_status string, payment_method string, "
              "provider_id string")


def _pay(rid, pid, ref, amount, acc="A1", status="SUCCESS", at=TS(2026, 6, 10, 10, 0)):
    return (rid, pid, acc, "B1", at, ref, Decimal(amount) if amount is not None else None, status, "UPI", "PR1")


def test_reference_present_copy_beats_load_order(spark):
    df = spark.createDataFrame([_pay(1, "P1", None, "10"), _pay(2, "P1", "R1", "10"), _pay(3, "P1", None, "10")],
                               PAY_SCHEMA)
    v = payment_versions(df)
    kept = surviving_copies(v).collect()
    assert [r["_row_id"] for r in kept] == [2]
    assert quarantine_list(v, "payment_id").count() == 0


def test_conflicting_copies_are_quarantined(spark):
    df = spark.createDataFrame([_pay(1, "P2", "R", "10"), _pay(2, "P2", "R", "11"),
                                _pay(3, "P3", "R", "10", status="success"), _pay(4, "P3", "R", "10"),
                                _pay(5, "P4", "R", None), _pay(6, "P4", "R", "10"), _pay(7, None, "R", "10")],
                               PAY_SCHEMA)
    v = payment_versions(df)
    assert sorted(r[0] for r in quarantine_list(v, "payment_id").collect()) == ["P2", "P4"]
    assert sorted(r["payment_id"] for r in surviving_copies(v).collect()) == ["P3"]


def test_keyed_versions_matches_distinct_count_rule(spark):
    rows = [(1, "K", "a", None), (2, "K", "A", None), (3, "L", "a", 1), (4, "L", "a", None), (5, "M", None, None),
            (6, "M", None, None), (7, "N", "x", 2)]
    df = spark.createDataFrame(rows, "_row_id bigint, k string, t string, n bigint")
    v = keyed_versions(df, "k", ["t", "n"], [F.col("_row_id")])
    flags = {r.k: r._conflict for r in v.collect()}
    assert flags == {"K": False, "L": True, "M": False, "N": False}


ACC_SCHEMA = ("_row_id bigint, account_id string, borrower_id string, loan_type string, principal_amount "
              "decimal(18,2), outstanding_amount decimal(18,2), dpd bigint, risk_segment string, status string, "
              "opened_at timestamp_ntz, timezone string, schema_version string")


def _acc(rid, acc, tz, dpd=10, borrower="B1"):
    return (rid, acc, borrower, "HOME", Decimal("100"), Decimal("50"), dpd, "HIGH", "ACTIVE", None, tz, "v1")


def test_ist_conversion_by_account_zone(spark):
    accounts = clean_accounts(spark.createDataFrame([_acc(1, "A1", "UTC"), _acc(2, "A2", "Asia/Dubai"),
                                                     _acc(3, "A3", "utc"), _acc(4, "A4", "Europe/Paris"),
                                                     _acc(5, "A5", None)], ACC_SCHEMA))
    pays = spark.createDataFrame([
        _pay(1, "P1", "R", "1", acc="A1", at=TS(2026, 7, 31, 20, 0)),
        _pay(2, "P2", "R", "1", acc="A2", at=TS(2026, 7, 31, 22, 45)),
        _pay(3, "P3", "R", "1", acc="A3", at=TS(2026, 7, 31, 20, 0)),
        _pay(4, "P4", "R", "1", acc="A4", at=TS(2026, 7, 31, 20, 0)),
        _pay(5, "P5", "R", "1", acc="A5", at=TS(2026, 7, 31, 20, 0)),
        _pay(6, "P6", "R", "1", acc="ORPHAN", at=TS(2026, 7, 31, 20, 0))], PAY_SCHEMA)
    out = {r.payment_id: r for r in clean_payments(payment_versions(pays), accounts).collect()}
    assert set(out) == {"P1", "P2", "P3", "P4", "P5"}
    assert out["P1"].event_at_ist == TS(2026, 8, 1, 1, 30) and out["P1"].month_start == dt.date(2026, 8, 1)
    assert out["P2"].event_at_ist == TS(2026, 8, 1, 0, 15)
    assert out["P3"].event_at_ist == TS(2026, 8, 1, 1, 30)
    assert out["P4"].event_at_ist is None and out["P4"].month_start is None
    assert out["P5"].event_at_ist is None
    assert out["P1"].timezone_inferred_flag == 1


def test_repeated_account_ids_fan_out(spark):
    accounts = clean_accounts(spark.createDataFrame([_acc(1, "A1", "UTC", borrower="B1"),
                                                     _acc(2, "A1", "UTC", borrower="B9")], ACC_SCHEMA))
    pays = spark.createDataFrame([_pay(1, "P1", "R", "5")], PAY_SCHEMA)
    out = clean_payments(payment_versions(pays), accounts).collect()
    assert sorted((r.borrower_id, r.borrower_id_mismatch_flag) for r in out) == [("B1", 0), ("B9", 1)]


def test_interval_conversion_is_inclusive_of_seven_days(spark):
    d = dt.date(2026, 6, 1)
    contacts = spark.createDataFrame([("A1", d, "VOICE"), ("A2", d, "VOICE")], "account_id string, day date, channel string")
    pays = spark.createDataFrame([("A1", d, Decimal("1")), ("A1", d + dt.timedelta(days=7), Decimal("2")),
                                  ("A1", d + dt.timedelta(days=8), Decimal("4")), ("A1", d - dt.timedelta(days=1),
                                                                                  Decimal("8")),
                                  ("A2", d + dt.timedelta(days=3), None)],
                                 "account_id string, pay_day date, amount decimal(18,2)")
    out = {r.account_id: r for r in conversion_within(contacts, pays, "account_id", "day", "pay_day", "amount", 7)
           .collect()}
    assert out["A1"].converted_7d == 1 and out["A1"].recovery_7d == Decimal("3.00")
    assert out["A2"].converted_7d == 1 and out["A2"].recovery_7d == 0


def test_fixed_mix_decomposition_hand_example(spark):
    june, july = dt.date(2026, 6, 1), dt.date(2026, 7, 1)
    rows = ([(june, "X", "HIGH", "HOME", 1, Decimal("10"))] * 10 + [(july, "X", "HIGH", "HOME", 1, Decimal("15"))] * 20
            + [(june, "Y", "LOW", "AUTO", 1, Decimal("10"))] * 5 + [(july, None, "LOW", "AUTO", 1, Decimal("0"))])
    g = spark.createDataFrame(rows, "month_start date, dpd_bucket string, risk_segment string, loan_type string, "
                                    "targeted_flag int, successful_recovery decimal(28,2)")
    r = fixed_mix_decomposition(g).first()
    assert r.observed_base_recovery == Decimal("150.00") and r.observed_compare_recovery == Decimal("300.00")
    assert r.expected_compare_recovery == pytest.approx(200.0)
    assert r.estimated_mix_effect == pytest.approx(50.0) and r.estimated_within_segment_effect == pytest.approx(100.0)


def test_investment_scenarios_hand_example(spark):
    months = [(dt.date(2026, m, 1), 1, Decimal("181200000.00")) for m in range(1, 8)]
    kpis = spark.createDataFrame(months + [(dt.date(2026, 8, 1), 0, Decimal("5"))],
                                 "month_start date, is_complete_month int, clean_successful_recovery decimal(38,2)")
    out = {r.scenario: r for r in investment_scenarios(kpis).collect()}
    assert out["Base"].annualized_recovery == pytest.approx(181.2e6 * 12)
    assert round(out["Downside"].first_year_gross_recovery_roi, 2) == -0.35
    assert round(out["Base"].first_year_gross_recovery_roi, 2) == 0.09
    assert round(out["Upside"].first_year_gross_recovery_roi, 2) == 0.52
    assert out["Base"].gross_break_even_months == pytest.approx(11.0, abs=0.1)


def test_survivor_and_profile_conflict_ignore_case_and_accents(spark):
    rows = [(1, "B1", "José", "ana@x.in", TS(2026, 1, 1), None), (2, "B1", "JOSE", "ANA@x.in", None, TS(2026, 2, 1)),
            (3, "B2", "Ravi", "r@x.in", TS(2026, 1, 1), None), (4, "B2", "Ravi", "other@x.in", TS(2026, 1, 1), None),
            (5, None, "Nobody", None, None, None)]
    df = spark.createDataFrame(rows, "_row_id bigint, borrower_id string, name string, email string, "
                                     "created_at timestamp_ntz, updated_at timestamp_ntz")
    order = [F.coalesce("updated_at", "created_at"), F.col("created_at"), F.col("_row_id")]
    out = {r.borrower_id: r for r in survive_master(df, "borrower_id", ["name", "email"], order, "flag").collect()}
    assert set(out) == {"B1", "B2"}
    assert out["B1"]._row_id == 2 and out["B1"].flag == 0 and out["B1"].source_row_count == 2
    assert out["B2"]._row_id == 4 and out["B2"].flag == 1 and out["B2"].distinct_profile_count == 2


def test_top_called_accounts_match_brute_force_with_ties(spark):
    counts = {(m, f"A{i:03d}"): (i * 37) % 11 for m in (1, 2) for i in range(60)}
    rows = [(TS(2026, m, 1).date(), a, "ANSWERED") for (m, a), n in counts.items() for _ in range(n)]
    calls = spark.createDataFrame(rows, "month_start date, account_id string, call_status string")
    payments = spark.createDataFrame([], "month_start date, account_id string, payment_status string, amount decimal(18,2)")
    got = top_called_accounts(calls, payments, k=7).collect()
    exp = []
    for m in (1, 2):
        ranked = sorted((-n, a) for (month, a), n in counts.items() if month == m and n)[:7]
        exp += [(m, i + 1, a, -n) for i, (n, a) in enumerate(ranked)]
    assert sorted((r.month_start.month, r["rank"], r.account_id, r.calls) for r in got) == sorted(exp)


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for a in members[1:]:
            ra, rb = find(a), find(members[0])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_connected_components_match_union_find(spark):
    nodes = [f"N{i:02d}" for i in range(30)]
    edges = [(f"N{i:02d}", f"k{i // 3}") for i in range(0, 18)] + [("N05", "k9"), ("N20", "k9"), ("N29", "k10"),
                                                                     ("N21", "chain"), ("N28", "chain")]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "node string, key string"))
    assert {r.node: r.component for r in got.collect()} == _union_find(edges, nodes)


def test_connected_components_follow_long_chains(spark):
    # a 200-node chain in shuffled id order, far longer than any fixed round budget
    import random
    order = [f"N{i:03d}" for i in range(200)]
    random.Random(7).shuffle(order)
    edges = [(order[i], f"link{i}") for i in range(199)] + [(order[i + 1], f"link{i}") for i in range(199)]
    edges += [("Z1", "lonely"), ("Z2", "other")]
    nodes = order + ["Z1", "Z2", "Z3"]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "node string, key string"))
    assert {r.node: r.component for r in got.collect()} == _union_find(edges, nodes)


def test_nonnegative_check_fails_on_empty_input(spark):
    empty = spark.createDataFrame([], "amount decimal(18,2)")
    r = checks.nonnegative(empty, "amount", "t").first()
    assert r.result == "FAIL" and r.rows_checked == 0 and r.violations is None
    ok = checks.nonnegative(spark.createDataFrame([(Decimal("1"),)], "amount decimal(18,2)"), "amount", "t").first()
    assert ok.result == "PASS"
    with pytest.raises(checks.ContractViolation):
        checks.enforce(checks.nonnegative(empty, "amount", "t"))


def test_link_accounts_with_event_zone(spark):
    accounts = clean_accounts(spark.createDataFrame([_acc(1, "A1", "UTC")], ACC_SCHEMA))
    calls = spark.createDataFrame([("C1", "A1", "B1", TS(2026, 1, 1, 23, 0), "Asia/Dubai")],
                                  "call_id string, account_id string, borrower_id string, event_at timestamp_ntz, "
                                  "timezone string")
    r = link_accounts(calls, accounts, zone="event").first()
    assert r.event_at_ist == TS(2026, 1, 2, 0, 30) and r.timezone_used == "Asia/Dubai"
    assert r.timezone_inferred_flag == 0


def test_payment_critical_fields_exclude_reference_and_borrower():
    assert "payment_reference" not in PAYMENT_CRITICAL and "borrower_id" not in PAYMENT_CRITICAL


def test_struct_schema_helpers_keep_types(spark):
    df = spark.createDataFrame([(1, "x")], T.StructType([T.StructField("a", T.LongType()),
                                                         T.StructField("b", T.StringType())]))
    assert keyed_versions(df, "b", ["a"], [F.col("a")]).columns == ["b", "_conflict", "a"]


def test_values_that_end_in_a_line_end_do_not_parse(spark):
    from arrears.functions import parse
    row = spark.createDataFrame([("2026-01-01 10:00:00\n", "2026-01-01\n", "12\n")], "t string, d string, n string").select(
        parse.parse_timestamp("t"), parse.parse_date("d"), parse.parse_money("n"), parse.parse_integer("n"), parse.parse_decimal("n"))
    assert list(row.first()) == [None] * 5


def test_reports_see_rows_added_to_a_load(spark, tmp_path):
    folder = str(tmp_path)
    accounts = {"account_id": "LN1", "timezone": "UTC"}
    complaint = {"complaint_id": "C1", "account_id": "LN1", "event_at": "2026-01-05 10:00:00"}

    def add(table, values, row_id):
        row = (row_id, *[values.get(c) for c in RAW_COLUMNS[table]], TS(2026, 1, 6))
        spark.createDataFrame([row], raw_schema(table)).write.mode("append").parquet(f"{folder}/{table}.parquet")

    add("raw_accounts", accounts, 1)
    add("raw_complaints", complaint, 1)
    assert reports.clean_complaints(spark, folder).count() == 1
    replaced = tables_for(spark, folder).store
    assert tables_for(spark, folder).store == replaced
    add("raw_complaints", complaint | {"complaint_id": "C2"}, 2)
    assert {r.complaint_id for r in reports.clean_complaints(spark, folder).collect()} == {"C1", "C2"}
    assert not os.path.exists(replaced.removeprefix("file:"))


def test_versions_of_batches_merge_to_those_of_all_copies(spark):
    copies = spark.createDataFrame([  # id, critical value, reference, load order, batch
        ("same", "x", None, 1, 0), ("same", "X", "r", 2, 0), ("same", "x", None, 3, 1),
        ("later conflict", "x", "r", 4, 0), ("later conflict", "y", None, 5, 1),
        ("later null", "x", None, 6, 0), ("later null", None, None, 7, 1),
        ("early conflict", "x", None, 8, 0), ("early conflict", "y", None, 9, 0), ("early conflict", "y", None, 10, 1),
        ("always conflict", "x", None, 11, 0), ("always conflict", "y", None, 12, 0),
        ("always conflict", "x", None, 13, 1), ("always conflict", "y", None, 14, 1), ("once", None, None, 15, 1),
    ], "id string, value string, reference string, _row_id long, batch int")

    def versions(rows):
        return keyed_versions(rows, "id", ["value"], [F.col("reference").isNotNull(), F.col("_row_id")])

    merged = versions(versions(copies.filter("batch = 0")).union(versions(copies.filter("batch = 1"))))
    assert merged.columns == versions(copies).columns
    assert sorted(map(tuple, merged.select("id", "_conflict", "_row_id").collect())) == [
        ("always conflict", True, 14), ("early conflict", True, 10), ("later conflict", True, 4), ("later null", True, 7),
        ("once", False, 15), ("same", False, 2)]
