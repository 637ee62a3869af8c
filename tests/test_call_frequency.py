"""Rates by monthly call count, worked out by hand on built account months."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from arrears.plans import marts

JUNE, JULY = dt.date(2026, 6, 1), dt.date(2026, 7, 1)


@pytest.fixture(scope="module")
def account_months(spark):
    #        month, complete, calls, complaints, severe, paid
    rows = [(JUNE, 1, 0, 0, 0, 0), (JUNE, 1, 0, 2, 1, 300), (JUNE, 1, 1, 0, 0, 0), (JUNE, 1, 2, 1, 0, 50), (JUNE, 1, 3, 0, 0, 0),
            (JUNE, 1, 5, 0, 0, 10), (JUNE, 1, 6, 1, 1, 0), (JUNE, 1, 10, 0, 0, 0), (JUNE, 1, 11, 0, 0, 0), (JUNE, 1, 900, 3, 0, 20),
            (JULY, 0, 2, 1, 1, 40)]
    return spark.createDataFrame([(m, c, calls, n, s, int(p > 0), Decimal(p)) for m, c, calls, n, s, p in rows],
                                 "month_start date, is_complete_month int, calls_total long, complaint_count long, "
                                 "severe_complaint_count long, payer_flag int, successful_recovery decimal(28,2)")


def test_recovery_by_call_count(account_months):
    frequency = marts.attempt_frequency(account_months)
    want = [(JUNE, "0", 2, 0.5, 150.0, 0.5), (JUNE, "1", 1, 0.0, 0.0, 0.0), (JUNE, "2", 1, 1.0, 50.0, 1.0), (JUNE, "3-5", 2, 0.5, 5.0, 0.0),
            (JUNE, "6-10", 2, 0.0, 0.0, 0.5), (JUNE, "11+", 2, 0.5, 10.0, 0.5), (JULY, "2", 1, 1.0, 40.0, 1.0)]
    assert sorted(map(tuple, frequency.collect())) == sorted(want)
    assert [tuple(r)[:-1] for r in marts.attempt_frequency_evidence(frequency).collect()] == want
