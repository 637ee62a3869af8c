"""Queries whose result is approximate or learned, checked against exact or brute-force answers."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from arrears import reports
from arrears.functions.measures import code_is
from arrears.plans.models import holdout_auc
from tests.compare import assert_same_rows
from tests.conftest import sf_dir
from tests.test_operators import _union_find


@pytest.fixture(scope="module")
def src():
    return sf_dir("sf0.01")


def test_approx_reach_within_tolerance(spark, src):
    approx = {(r.month_start, r.channel): r.reached_accounts for r in reports.approx_monthly_reach(spark, src).collect()}
    inter = reports.interaction_account_days(spark, src)
    exact = {(r.m, r.channel): r.n for r in inter.groupBy(F.trunc("interaction_date", "MM").alias("m"), "channel")
             .agg(F.count_distinct("account_id").alias("n")).collect()}
    pay = reports.clean_payments(spark, src).filter(code_is("payment_status", "SUCCESS"))
    exact.update({(r.month_start, "PAYER"): r.n for r in pay.groupBy("month_start")
                  .agg(F.count_distinct("account_id").alias("n")).collect()})
    assert set(approx) == set(exact)
    errs = [abs(approx[k] - exact[k]) / max(exact[k], 1) for k in exact]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_duration_quantiles_rank_within_one_percent(spark, src):
    q = reports.approx_call_duration_quantiles(spark, src).collect()
    calls = (reports.clean_calls(spark, src).filter(F.col("duration_sec").isNotNull())
             .select("month_start", "vendor_id", "duration_sec").toPandas())
    for r in q:
        grp = calls[(calls.month_start == r.month_start) if r.month_start is not None else calls.month_start.isna()]
        grp = grp[(grp.vendor_id == r.vendor_id) if r.vendor_id is not None else grp.vendor_id.isna()]
        vals = sorted(grp.duration_sec.tolist())
        n = len(vals)
        assert n == r.calls
        for p, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = p * n
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            dist = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert dist <= 0.01 * n + 1, (r, p, v)


def test_contact_clusters_match_union_find(spark, src):
    stg = reports.stage_borrowers(spark, src).toPandas()
    stg = stg[stg.borrower_id.notna()]
    edges = []
    for r in stg.itertuples():
        if r.phone is not None and isinstance(r.phone, str):
            digits = "".join(ch for ch in r.phone if ch.isdigit())
            if digits:
                edges.append((r.borrower_id, "p:" + digits))
        if r.email is not None and isinstance(r.email, str):
            edges.append((r.borrower_id, "e:" + r.email.lower()))
    nodes = sorted(set(stg.borrower_id))
    expected = _union_find(edges, nodes)
    got = {r.borrower_id: (r.cluster_id, r.cluster_size) for r in reports.borrower_contact_clusters(spark, src).collect()}
    assert {k: v[0] for k, v in got.items()} == expected
    sizes = pd.Series(list(expected.values())).value_counts().to_dict()
    assert all(v[1] == sizes[v[0]] for v in got.values())


def test_payer_propensity_beats_chance_on_held_out_month(spark, src):
    spark.range(1).observe(Observation(), F.count(F.lit(1)).alias("n")).collect()  # scoring works after observed jobs, too
    scored = reports.payer_propensity_model(spark, src)
    splits = {r.split for r in scored.select("split").distinct().collect()}
    assert splits == {"train", "holdout", "score"}
    assert scored.filter((F.col("payer_probability") < 0) | (F.col("payer_probability") > 1)).count() == 0
    assert holdout_auc(scored) > 0.6


def test_targeting_effect_matches_pandas(spark):
    src = sf_dir("sf0.001")
    panel = reports.counterfactual_panel(spark, src).toPandas()
    am = (panel.groupby(["account_id", "month_start"])
          .agg(rec=("successful_recovery", lambda s: float(sum(float(x) for x in s)) / len(s)),
               t=("targeted_flag", "max"), c=("is_complete_month", "max")).reset_index())
    am = am[am.c == 1]
    am["month_start"] = pd.to_datetime(am.month_start)
    prev = am.copy()
    prev["month_start"] = prev.month_start + pd.DateOffset(months=1)
    pairs = am.merge(prev, on=["account_id", "month_start"], suffixes=("", "_p"))
    pairs = pairs[pairs.t_p == 0]
    pairs["delta"] = pairs.rec - pairs.rec_p
    tr, co = pairs[pairs.t == 1].delta, pairs[pairs.t == 0].delta
    got = {r.scope: r for r in reports.targeting_effect_estimate(spark, src).collect()}
    pooled = got["ALL"]
    assert pooled.treated_accounts == len(tr) and pooled.control_accounts == len(co)
    assert pooled.did_estimate == pytest.approx(tr.mean() - co.mean(), rel=1e-9, abs=1e-6)
    se = math.sqrt(tr.var(ddof=1) / len(tr) + co.var(ddof=1) / len(co))
    assert pooled.std_error == pytest.approx(se, rel=1e-9)


def test_compare_helper_detects_a_changed_value(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 3.0)], "a int, b double")
    assert_same_rows(df, [(2, 3.0), (1, 2.0)])
    with pytest.raises(AssertionError):
        assert_same_rows(df, [(1, 2.0), (2, 3.5)])
    with pytest.raises(AssertionError):
        assert_same_rows(df, [(1, 2.0)])
