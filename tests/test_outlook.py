"""As-of joins, channel credit, redrawn samples and the dashboard against plain computations. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrears import reports
from arrears.operators.asof import as_of
from arrears.plans import outlook
from arrears.plans.attribution import channel_path_attribution
from tests.conftest import sf_dir

DAY = dt.date(2026, 1, 1)


@pytest.mark.parametrize("slices", ["month", "hour"])
def test_as_of_takes_the_latest_earlier_row(spark, slices):
    rng = random.Random(3)
    time = lambda: None if rng.random() < 0.05 else dt.datetime(2026, 1, 1) + dt.timedelta(hours=rng.randrange(3000))
    key = lambda: rng.choice(["a"] * 8 + ["b", "c", None])
    rows = [(key(), time(), i % 50) for i in range(400)] + [("a", dt.datetime(2026, 1, 2), 7)] * 3
    history = [(key(), time(), rng.choice(["X", "Y", None]), i) for i in range(300)]
    want = Counter()
    for k, at, n in rows:
        found = [(t, tie, v) for key_, t, v, tie in history if None not in (k, at, t, v) and key_ == k and t <= at]
        want[k, at, n, max(found)[2] if found else None] += 1
    left = spark.createDataFrame(rows, "key string, at timestamp_ntz, n long")
    right = spark.createDataFrame(history, "key string, at timestamp_ntz, status string, tie long")
    assert Counter(map(tuple, as_of(left, right, "key", "at", "status", "tie", slices).collect())) == want
    assert as_of(left, right.limit(0), "key", "at", "status", "tie").filter("status is null").count() == len(rows)


def _payments(spark, rows):
    return spark.createDataFrame([(a, DAY + dt.timedelta(d), Decimal(x), s) for a, d, x, s in rows],
                                 "account_id string, event_date_ist date, amount decimal(18,2), payment_status string")


def _contacts(spark, rows):
    return spark.createDataFrame([(a, DAY + dt.timedelta(d), c) for a, d, c in rows], "account_id string, interaction_date date, channel string")


def test_channel_credit_by_hand(spark):
    # Journeys: SMS > VOICE > paid 100; VOICE > paid 50; SMS > unpaid; and 30 paid without contact.
    contacts = _contacts(spark, [("a", 1, "SMS"), ("a", 2, "VOICE"), ("a", 2, "VOICE"), ("b", 5, "VOICE"), ("b", 6, "SMS")])
    payments = _payments(spark, [("a", 2, 100, "success"), ("b", 5, 50, "SUCCESS"), ("c", 1, 30, "SUCCESS"), ("a", 9, 70, "FAILED")])
    got = {r.channel: tuple(r)[1:] for r in channel_path_attribution(contacts, payments).collect()}
    # START goes to SMS in 2 of 3 journeys and SMS to VOICE in 1 of 2; VOICE always leads to PAID. So the chance is 2/3,
    # none without VOICE and 1/3 without SMS: effects 1 and 1/2.
    assert got["VOICE"] == (2, pytest.approx(1), pytest.approx(100)) and got["SMS"] == (2, pytest.approx(0.5), pytest.approx(50))
    assert got["NONE"] == (1, None, 30)
    alone = channel_path_attribution(contacts.limit(0), payments).collect()
    assert [(r.channel, r.journeys, r.credited_recovery) for r in alone] == [("NONE", 3, 180)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_channel_credits_add_up(spark, scale):
    credits = reports.channel_path_attribution(spark, sf_dir(scale)).agg(F.sum("credited_recovery")).first()[0]
    paid = reports.clean_payments(spark, sf_dir(scale)).filter("upper(payment_status) = 'SUCCESS' and event_date_ist is not null")
    assert credits == pytest.approx(float(paid.agg(F.sum("amount")).first()[0]))


def test_intervals_equal_those_of_plain_resampling(spark):
    src = sf_dir("sf0.01")
    got = {r.metric: r for r in reports.recovery_change_intervals(spark, src).collect()}
    assert {tuple(r) for r in reports.recovery_change_intervals(spark, src).collect()} == {tuple(r) for r in got.values()}
    groups = outlook._account_sums(reports.tables_for(spark, src).golden_account_month, outlook.BASE_MONTH, outlook.COMPARE_MONTH).toPandas()
    times = groups.pop("accounts").to_numpy()
    drawn = np.random.default_rng(5).multinomial(times.sum(), times / times.sum(), 4000) @ groups.to_numpy(float)
    sums = dict(zip(groups.columns, drawn.T))
    for metric, (over, under) in outlook.RATIOS.items():
        change = sums[f"compare_{over}"] / sums[f"base_{over}"] * (sums[f"base_{under}"] / sums[f"compare_{under}"] if under else 1) - 1
        low, high = np.percentile(change, [2.5, 97.5])
        row = got[metric]
        assert abs(row.lower - low) < 0.1 * (high - low) and abs(row.upper - high) < 0.1 * (high - low)
        assert row.lower < row.relative_change < row.upper and row.claim_inside_flag == (row.lower <= 0.11 <= row.upper)


def test_dashboard_repeats_the_figures_of_its_reports(spark):
    src = sf_dir("sf0.001")
    got = {(r.section_no, r.item, r.measure): r.value for r in reports.executive_dashboard(spark, src).collect()}
    for r in reports.metric_sensitivity(spark, src).collect():
        assert got.get((1, r.metric, "compare_value"), "left out") == ("left out" if r.metric == "recovery_from_targeted_accounts" else r.compare_value)
    months = defaultdict(float, {f"{r.month_start:%Y-%m}": float(r.clean_successful_recovery)
                                 for r in reports.monthly_recovery_kpis(spark, src).filter("is_complete_month = 1").collect()})
    assert {k[1]: v for k, v in got.items() if k[0] == 2} == months
    assert got[4, "Base", "assumed_incremental_lift"] == 0.05 and len(got) == 6 * 3 + len(months) + 2 + 12
