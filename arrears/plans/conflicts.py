"""Tell versions of one person with changed details from different people under one id.

Each version is compared with the master field by field: the values are equal,
similar, different, or one is missing. People whose details changed and people who were mixed up leave
different patterns, and how often each field agrees in either case is learned from the patterns themselves
by expectation maximisation, without labels. There are at most 4 to the 5 patterns, so learning works on their counts, however many versions there are.
"""

from __future__ import annotations

import unicodedata

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIELDS = ["name", "phone", "email", "city", "state"]
MISSING, DIFFERENT, SIMILAR, EQUAL = range(4)
#: Share of characters that may differ in similar values.
SIMILAR_SHARE = 0.3

# Letters with accents below U+2000 and the letters they stand on.
_PLAIN = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in range(0xC0, 0x2000) if unicodedata.decomposition(chr(c))[:1] not in ("", "<")}


def plain(value: str | Column) -> Column:
    """A text without case, accents and outer spaces; null if nothing is left."""
    value = F.translate(F.col(value) if isinstance(value, str) else value, "".join(_PLAIN), "".join(_PLAIN.values()))
    value = F.trim(F.lower(F.regexp_replace(value, r"\p{M}", "")))
    return F.when(value != "", value)


def agreement(a: Column, b: Column) -> Column:
    """How far two plain values agree."""
    near = F.levenshtein(a, b) <= SIMILAR_SHARE * F.greatest(F.length(a), F.length(b))
    return F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL).when(near, SIMILAR).otherwise(DIFFERENT)


def learn_agreement(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The chance that a pattern (a row of levels, one for each field) comes from one person.

    Fields count as independent for one person and for two. A missing value tells nothing, and a better agreement never lowers the chance.
    """
    start = np.array([[1, 0.1, 0.2, 0.7], [1, 0.8, 0.1, 0.1]])  # of one person, and of two
    levels, share = np.repeat(start[:, None], patterns.shape[1], 1), 0.5
    at = np.arange(patterns.shape[1])
    for _ in range(rounds):
        ratio = levels[0] / levels[1]
        ratio[:, DIFFERENT:] = np.maximum.accumulate(ratio[:, DIFFERENT:], 1)
        odds = share / (1 - share) * ratio[at, patterns].prod(1)
        same = odds / (1 + odds)
        for k, weight in enumerate((same * counts, (1 - same) * counts)):
            for field in at:
                seen = np.bincount(patterns[:, field], weight, 4)[DIFFERENT:] + start[k, DIFFERENT:]  # as if one more was seen
                levels[k, field, DIFFERENT:] = seen / seen.sum()
        share = ((same * counts).sum() + 1) / (counts.sum() + 2)
    return np.clip(same, 1e-12, 1)


def other_versions(stg_borrowers: DataFrame, masters: DataFrame) -> DataFrame:
    """The versions that did not become the master's, of ids whose versions disagree."""
    newest = [F.coalesce("updated_at", "created_at"), F.col("created_at"), F.col("_row_id")]
    nth = F.row_number().over(Window.partitionBy("borrower_id").orderBy(*[c.desc_nulls_last() for c in newest]))  # few for each id
    disagree = masters.filter("borrower_conflict_flag = 1").select("borrower_id")
    return (stg_borrowers.withColumn("_nth", nth).filter("_nth > 1").join(disagree, "borrower_id", "left_semi")
            .select("borrower_id", *FIELDS))


def same_person_probability(versions: DataFrame, masters: DataFrame, *by: str) -> DataFrame:
    """Per ``borrower_id`` and columns ``by``: the number of ``versions`` and the chance that all are the master's person.

    ``versions`` and ``masters`` have ``borrower_id`` and the fields; ``masters`` has each id once. Versions
    without a master are left out, repeated versions are all compared.
    """
    master = masters.select("borrower_id", *[plain(f).alias(f"_{f}") for f in FIELDS])
    levels = [agreement(F.col(f), F.col(f"_{f}")).alias(f) for f in FIELDS]
    compared = (versions.select("borrower_id", *by, *[plain(f).alias(f) for f in FIELDS]).join(master, "borrower_id")
                .select("borrower_id", *by, *levels))
    rows = compared.groupBy(*FIELDS).count().orderBy(*FIELDS).collect()  # a row for each pattern
    patterns = np.array([r[:-1] for r in rows], int).reshape(-1, len(FIELDS))
    same = learn_agreement(patterns, np.array([r[-1] for r in rows], float)) if rows else []
    chances = versions.sparkSession.createDataFrame([(*map(int, p), float(s)) for p, s in zip(patterns, same)],
                                                    ", ".join(f"{f} int" for f in FIELDS) + ", _same double")
    return (compared.join(F.broadcast(chances), FIELDS).groupBy("borrower_id", *by)
            .agg(F.count(F.lit(1)).alias("compared_versions"), F.exp(F.sum(F.log("_same"))).alias("same_person_probability")))
