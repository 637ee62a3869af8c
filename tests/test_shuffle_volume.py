"""Steps whose shuffles and sorts must not outgrow the rows. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from arrears.operators import dedupe
from arrears.operators.survivorship import survive_master
from arrears.plans import golden, panel


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_masters_are_shuffled_once(spark):
    rows = spark.createDataFrame([("B1", "Ann", 1), ("B1", "ANN", 2), ("B1", "Eve", 3), ("B2", "Bo", 4), (None, "Cy", 5)], "id string, name string, nr long")
    out = survive_master(rows, "id", ["name"], [F.col("nr")], "flag")
    assert _plan(out).count("Exchange") == 1
    assert sorted(tuple(r) for r in out.collect()) == [("B1", "Eve", 3, 3, 2, 1), ("B2", "Bo", 4, 1, 1, 0)]


def test_targeted_days_are_counted_without_more_rows(spark):
    days = [("A1", "2026-07-01", "C1"), ("A1", "2026-07-01", "C2"), ("A1", "2026-07-31", "C1"), ("A1", "2026-08-31", None), ("A1", None, "C1")]
    rows = (spark.createDataFrame(days, "account_id string, day string, campaign_id string").withColumn("target_date", F.to_date("day"))
            .withColumn("month_start", F.trunc("target_date", "MM")).withColumns({c: F.lit(1) for c in (
                "priority", "campaign_window_valid_flag", "static_target_rule_match_flag")}).withColumn("recommended_channel", F.lit("SMS")))
    out = golden.targeting_rollup(rows)
    assert "Expand" not in _plan(out)
    assert {r.month_start: (r.target_rows, r.targeted_days, r.campaigns_targeted) for r in out.collect()} == {
        dt.date(2026, 7, 1): (3, 2, 2), dt.date(2026, 8, 1): (1, 1, 0), None: (1, 0, 1)}


def test_panel_parts_follow_from_its_rows(spark, monkeypatch):
    monkeypatch.setattr(panel, "ORDERED", 10)
    derived = {"post_midyear_flag", "newly_targeted_flag", "prior_avg_recovery", "prior_payer_rate", "prior_avg_calls"}
    months = spark.range(100).select(F.col("id").alias("account_row_id"), *[
        F.lit(dt.date(2026, 7, 1)).alias(c) if c == "month_start" else F.col("id").cast("string").alias(c) if c == "account_id" else F.lit(0).alias(c)
        for c in panel.PANEL_COLUMNS if c not in derived])
    out = panel.panel_by_account_row(months)
    assert out.rdd.getNumPartitions() == 11
    assert out.count() == 100


def test_copies_are_sorted_once(spark):
    copies = spark.range(200).select((F.col("id") % 100).alias("nr"), F.when(F.col("id") >= 100, "AG1").alias("agent"), F.col("id").alias("_row_id"),
                                     F.when(F.col("id") == 107, "BUSY").when(F.col("id") == 8, None).when(F.col("id") < 100, "ok").otherwise("OK").alias("status"))
    out = dedupe.keyed_versions(copies, "nr", ["status"], [F.col("agent").isNotNull(), F.col("_row_id")])
    assert _plan(out).count("Sort [") == 1
    assert {(r.nr, r._conflict, r._row_id) for r in out.collect()} == {(n, n in (7, 8), n + 100) for n in range(100)}


def test_copies_are_sorted_in_parts_that_follow_from_their_rows(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "ORDERED", 10)
    copies = spark.range(200).select((F.col("id") % 100).alias("nr"), F.col("id").alias("_row_id"), F.lit("OK").alias("status"))
    out = dedupe.keyed_versions(copies, "nr", ["status"], [F.col("_row_id")])
    assert out.rdd.getNumPartitions() == 21
    assert out.count() == 100


def test_account_months_are_joined_in_parts_that_follow_from_the_accounts(spark, monkeypatch):
    monkeypatch.setattr(golden, "JOINED", 10)
    texts = ["account_id", "borrower_id", "loan_type", "dpd_bucket", "risk_segment", "account_status", "account_timezone", "city", "state"]
    accounts = spark.range(200).select(F.col("id").alias("_row_id"), *[F.col("id").cast("string").alias(c) for c in texts],
                                       *[F.lit(0).alias(c) for c in ("principal_amount", "outstanding_amount", "dpd", "borrower_conflict_flag")])
    months = spark.createDataFrame([(dt.date(2026, 7, 1),), (dt.date(2026, 8, 1),)], "month_start date")
    complaints = spark.createDataFrame([("5", dt.date(2026, 7, 1), 3)], "account_id string, month_start date, complaint_count long")
    out = golden.golden_account_month(accounts, months, months.selectExpr("max(month_start) AS observed_through"), [complaints])
    assert out.rdd.getNumPartitions() == 21
    assert out.count() == 400
    assert [(r.account_id, r.month_start, r.complaint_count) for r in out.filter("complaint_count > 0").collect()] == [("5", dt.date(2026, 7, 1), 3)]


def test_agents_vendors_and_messages_are_counted_in_one_shuffle(spark):
    july = dt.date(2026, 7, 1)
    calls = spark.createDataFrame([("A1", july, "G1", "V1"), ("A1", july, "G2", "V1"), ("A1", july, "G1", None), ("A2", july, None, None)],
                                  "account_id string, month_start date, agent_id string, vendor_id string").withColumns(
        {"direction": F.lit("OUTBOUND"), "call_status": F.lit("ANSWERED"), "duration_sec": F.lit(60)})
    out = golden.call_rollup(calls)
    assert _plan(out).count("Exchange") == 1
    assert {r.account_id: (r.calls_total, r.calling_agents, r.calling_vendors) for r in out.collect()} == {"A1": (3, 2, 1), "A2": (1, 0, 0)}
    texts = calls.select("account_id", "month_start", F.col("agent_id").alias("message_id"), F.lit("SENT").alias("event_type"))
    for out in (golden.sms_rollup(texts), golden.whatsapp_rollup(texts)):
        assert _plan(out).count("Exchange") == 1
        assert {tuple(r)[0]: tuple(r)[2:5] for r in out.collect()} == {"A1": (3, 2, 3), "A2": (1, 0, 1)}


def test_accounts_are_joined_once_with_all_rollups(spark):
    texts = ["account_id", "borrower_id", "loan_type", "dpd_bucket", "risk_segment", "account_status", "account_timezone", "city", "state"]
    accounts = spark.range(3).select(F.col("id").alias("_row_id"), *[F.col("id").cast("string").alias(c) for c in texts],
                                     *[F.lit(0).alias(c) for c in ("principal_amount", "outstanding_amount", "dpd", "borrower_conflict_flag")])
    july, august = dt.date(2026, 7, 1), dt.date(2026, 8, 1)
    months = spark.createDataFrame([(july,), (august,)], "month_start date")
    targets = spark.createDataFrame([("0", july, 2, 5), ("1", august, 1, None)], "account_id string, month_start date, target_rows long, max_priority long")
    complaints = spark.createDataFrame([("0", july, 3), ("0", august, 4), (None, july, 9), ("2", None, 9)], "account_id string, month_start date, complaint_count long")
    out = golden.golden_account_month(accounts, months, months.selectExpr("max(month_start) AS observed_through"), [targets, complaints])
    assert _plan(out).count("LeftOuter") == 1
    assert {(r.account_id, r.month_start.month): (r.targeted_flag, r.target_rows, r.max_priority, r.complaint_count) for r in out.collect()} == {
        ("0", 7): (1, 2, 5, 3), ("0", 8): (0, 0, None, 4), ("1", 7): (0, 0, None, 0), ("1", 8): (1, 1, None, 0), ("2", 7): (0, 0, None, 0), ("2", 8): (0, 0, None, 0)}
