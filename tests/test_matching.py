"""Matched comparison groups, and recovery as known at month ends. All rows are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrears import reports
from arrears.plans import matching
from arrears.plans.tables import RecoveryTables
from tests.conftest import sf_dir


def made_panel(spark, n=6000, effect=100.0):
    """Accounts deep in arrears are targeted more often and pay less; targeting adds ``effect``."""
    rng = np.random.default_rng(4)
    dpd = rng.integers(0, 200, n)
    treated = rng.random(n) < 0.05 + 0.4 * (dpd / 200)
    paid = 1000 - 4 * dpd + effect * treated + rng.normal(0, 20, n)
    rows = [(f"a{i}", i, int(t), None if i % 50 == 0 else int(d), 1000.0 + i % 7, None, 5.0, float(i % 3), "LOW" if i % 2 else None, "GOLD", float(p), 1)
            for i, (t, d, p) in enumerate(zip(treated, dpd, paid))]
    rows.append(("a1", -1, 1 - rows[1][2], *rows[1][3:]))  # an earlier row of an account, which does not count
    names = ["account_id", "account_row_id", "newly_targeted_flag", *matching.NUMBERS, *matching.CODES, *matching.OUTCOMES]
    types = ["string", "long", "int", "long", *["double"] * 4, *["string"] * 2, "double", "int"]
    return (spark.createDataFrame(rows, ", ".join(f"{a} {b}" for a, b in zip(names, types)))
            .withColumns({"month_start": F.lit(dt.date(2026, 7, 1)), "is_complete_month": F.lit(1)}))


def test_planted_effect_is_recovered(spark):
    accounts = matching.scored_accounts(made_panel(spark))
    assert accounts.count() == 6000
    got = {r.measure: r for r in matching.matching_balance(accounts, matching.match_controls(accounts)).collect()}
    assert abs(got["dpd"].difference_before) > 0.4 and abs(got["dpd"].difference_after) < 0.1
    paid = got["successful_recovery"]
    assert paid.treated_mean < paid.others_mean  # a plain comparison even has the wrong sign
    assert paid.matched_treated_mean - paid.matched_control_mean == pytest.approx(100, abs=25)


@pytest.mark.parametrize("ordered", [matching.ORDERED, 20])
def test_no_usable_control_is_left_over(spark, monkeypatch, ordered):
    monkeypatch.setattr(matching, "ORDERED", ordered)
    rng = np.random.default_rng(ordered)
    points = np.where(rng.random(900) < 0.3, 4000, rng.integers(0, matching.GRID + 1, 900))  # a third on one point
    score = dict((f"a{i}", p / matching.GRID) for i, p in enumerate(points.tolist()))
    treated = {a for a in score if rng.random() < 0.55}
    accounts = spark.createDataFrame([(a, int(a in treated), s) for a, s in score.items()], "account_id string, treated int, score double")
    rows = matching.match_controls(accounts).collect()
    assert {r.account_id for r in rows} == treated and len(rows) == len(treated)
    used = [r.control_account_id for r in rows if r.control_account_id]
    assert len(set(used)) == len(used) and not set(used) & treated
    assert all(r.score == score[r.account_id] and (r.control_account_id is None) == (r.control_score is None) for r in rows)
    assert all(abs(r.score - r.control_score) <= 0.01 and r.control_score == score[r.control_account_id] for r in rows if r.control_account_id)
    free = np.array([s for a, s in score.items() if a not in treated and a not in used])
    alone = [r.score for r in rows if r.control_account_id is None]
    assert alone and len(free) and all((np.abs(free - s) > 0.01).all() for s in alone)


@pytest.mark.parametrize("treated", [0, 1])
def test_accounts_of_one_kind_have_no_pairs(spark, treated):
    panel = made_panel(spark, 30).withColumn("newly_targeted_flag", F.lit(treated))
    pairs = matching.match_controls(matching.scored_accounts(panel)).collect()
    assert len(pairs) == 30 * treated and all(p.control_account_id is None for p in pairs)
    assert matching.match_controls(matching.scored_accounts(panel.limit(0))).count() == 0


def test_vintage_equals_payments_cleaned_on_that_day(spark):
    src, day = sf_dir("sf0.01"), "2026-05-01"
    then = RecoveryTables(spark, src, f"{day} 00:00:00").clean_payments.filter("upper(payment_status) = 'SUCCESS' and month_start is not null")
    want = then.groupBy("month_start").agg(F.count("*"), F.countDistinct("account_id"), F.sum("amount")).collect()
    got = reports.recovery_vintages(spark, src).filter(F.col("report_date") == F.lit(day).cast("date")).drop("report_date", "revision").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want)) and got
