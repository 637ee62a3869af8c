"""Changed details are told from different people, on made-up borrowers."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from arrears.plans.conflicts import DIFFERENT, EQUAL, FIELDS, MISSING, SIMILAR, agreement, learn_agreement, other_versions, plain, same_person_probability

COLUMNS = "borrower_id string, " + ", ".join(f"{f} string" for f in FIELDS)


def test_values_compare_without_case_accents_and_spaces(spark):
    row = spark.createDataFrame([(" ÉlodieNguyễn ", "elodienguyen", " ", "élodie", "x")], "a string, b string, c string, d string, e string")
    level = lambda a, b: agreement(plain(a), plain(b))
    levels = row.select(level("a", "b"), level("a", "c"), level("d", "b"), level("d", F.lit("elodia"))).first()
    assert tuple(levels) == (EQUAL, MISSING, DIFFERENT, SIMILAR)


def test_people_are_told_apart_without_labels(spark):
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("abcdefghijklmnop") for _ in range(n))
    person = lambda: [word(12), str(rng.randrange(10**9)), word(8) + "@x.in", rng.choice(["Pune", "Delhi", "Agra"]), rng.choice(["MH", "DL"])]
    masters = [(f"B{i}", *person()) for i in range(600)]
    versions, same = [], {}
    for i, (key, *fields) in enumerate(masters):
        same[key] = i % 3 > 0
        if same[key]:
            fields[0] = fields[0].upper() if i % 2 else fields[0][1] + fields[0][0] + fields[0][2:]
            fields[1 + i % 3] = None if i % 5 else str(rng.randrange(10**9))
        versions.append((key, *(fields if same[key] else person())))
    df = lambda rows: spark.createDataFrame(rows, COLUMNS)
    got = {r.borrower_id: r for r in same_person_probability(df(versions), df(masters)).collect()}
    assert np.mean([(got[k].same_person_probability > 0.5) == s for k, s in same.items()]) > 0.97
    twice = {r.borrower_id: r for r in same_person_probability(df(versions * 2), df(masters)).collect()}
    assert all(r.compared_versions == 2 for r in twice.values())
    assert same_person_probability(df([]), df(masters)).collect() == []


def test_better_agreement_never_lowers_the_chance():
    patterns = np.array(list(itertools.product(range(4), repeat=3)))
    counts = np.random.default_rng(1).integers(0, 1000, len(patterns)).astype(float)
    chance = dict(zip(map(tuple, patterns.tolist()), learn_agreement(patterns, counts)))
    for p, c in chance.items():
        for field in range(3):
            if 0 < p[field] < 3:
                assert chance[(*p[:field], p[field] + 1, *p[field + 1:])] >= c - 1e-9


def test_other_versions_leave_out_the_master(spark):
    rows = [(1, "A", "x", None, "2026-01-01"), (2, "A", "y", None, None), (3, "B", "z", None, None)]
    staged = spark.createDataFrame([(i, b, n, *[None] * 4, c, u) for i, b, n, u, c in rows],
                                   f"_row_id long, {COLUMNS}, created_at string, updated_at string")
    masters = spark.createDataFrame([("A", 1), ("B", 0)], "borrower_id string, borrower_conflict_flag int")
    assert [(r.borrower_id, r.name) for r in other_versions(staged, masters).collect()] == [("A", "y")]
