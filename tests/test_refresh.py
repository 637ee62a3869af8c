"""A refreshed account-month table equals one built anew, and a run publishes all tables or none."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arrears import reports
from arrears.operators.versions import BrokenContract, PublishedTables
from arrears.plans.checks import ContractViolation
from arrears.plans.refresh import read_account_months, refresh_account_months
from arrears.plans.tables import RecoveryTables
from arrears.publish import CHECKS, PUBLISHED, publish
from tests.conftest import sf_dir


def bag(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_equals_a_full_build(spark, tmp_path, scale):
    src, tables = sf_dir(scale), PublishedTables(spark, str(tmp_path))
    whole = reports.tables_for(spark, src).account_month_all_channels
    changes = reports.account_month_refresh(spark, src, "2026-07-20 00:00:00", str(tmp_path)).collect()
    assert tables.latest() == 2
    got = read_account_months(tables)
    assert got.columns == whole.columns and bag(got) == bag(whole)
    early = RecoveryTables(spark, src, "2026-07-20 00:00:00").account_month_all_channels
    assert bag(read_account_months(tables, 1)) == bag(early)
    # What changed, counted in plain Python.
    state = lambda df: {(r.month_start, r.account_row_id): r for r in df.drop("is_complete_month", "observed_through").collect()}
    a, b = state(early), state(whole)
    idle = lambda r: not any(r[r.__fields__.index("targeted_flag"):-1])
    changed = {(k[0], (a.get(k) or b.get(k)).account_id) for k in a.keys() | b.keys()
               if (a[k] != b[k] if k in a and k in b else not idle(a.get(k) or b.get(k)))}
    want = {m: (sum(1 for month, account in changed if month == m and account is not None),
                sum(r.successful_recovery for k, r in a.items() if k[0] == m), sum(r.successful_recovery for k, r in b.items() if k[0] == m))
            for m in {k[0] for k in a.keys() | b.keys()}}
    assert {r.month_start: tuple(r[1:]) for r in changes} == want
    parts = [tables.contents(v)["account_months"]["parts"] for v in (1, 2)]
    assert all(parts[0][str(m)] == parts[1][str(m)] for m, (n, *_) in want.items() if n == 0 and str(m) in parts[0])
    assert refresh_account_months(tables, reports.tables_for(spark, src)) == [] and tables.latest() == 2


def test_only_months_with_late_rows_are_written(spark, tmp_path):
    tables = PublishedTables(spark, str(tmp_path))
    source = RecoveryTables(spark, sf_dir("sf0.001"))
    first = refresh_account_months(tables, source)
    later = RecoveryTables(spark, sf_dir("sf0.001"))
    late = source.clean_complaints.filter("month_start = '2026-03-01'").limit(1)
    later.clean_complaints = source.clean_complaints.union(late)
    assert len(first) > 5 and refresh_account_months(tables, later) == ["2026-03-01"]
    total = lambda v: read_account_months(tables, v).agg(F.sum("complaint_count")).first()[0]
    assert total(2) == total(1) + late.join(source.dim_account, "account_id").count()


def test_all_tables_are_published_or_none(spark, tmp_path):
    src, target = sf_dir("sf0.001"), str(tmp_path / "out")
    names = publish(spark, src, target)
    tables = PublishedTables(spark, target)
    assert set(names) == set(tables.contents()) and set(PUBLISHED) < set(names)
    assert tables.read("clean_payments").count() == reports.clean_payments(spark, src).count()
    july = tables.read("golden_account_month", parts=["2026-07-01"])
    assert {r[0] for r in july.select("month_start").distinct().collect()} == {dt.date(2026, 7, 1)}
    with pytest.raises((BrokenContract, ContractViolation)):  # account ids repeat in this sample
        publish(spark, src, target, enforce=True)
    assert tables.latest() == 1 and set(CHECKS) < set(names)
