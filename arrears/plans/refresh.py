"""Keep the published account-month table up to date by rewriting only the months that changed.

Late rows can change months long past: a copy of a payment may replace or quarantine
the one that counted. So changed months are found by their content. The rollups of every month are
summed up in a fingerprint that is stored with the table; months whose fingerprint is
the same keep their files. The latest observed day stands in the version as well, not in
the rows, since it moves with every load.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.operators.versions import Checks, PublishedTables
from arrears.plans.golden import KEYS, NULLABLE_MEASURES, complete_month, golden_account_month
from arrears.plans.tables import RecoveryTables

TABLE = "account_months"


def _fingerprint(rows: DataFrame, name: str, *by: str) -> DataFrame:
    """``month`` and the sum of the hashes of its rows, in any order."""
    return (rows.select(*by, F.xxhash64(*rows.columns).cast("decimal(20,0)").alias("_hash")).groupBy(*by)
            .agg(F.concat_ws(":", F.lit(name), F.count(F.lit(1)), F.sum("_hash").cast("string")).alias("print"))
            .select((F.col(by[0]).cast("string") if by else F.lit(None).cast("string")).alias("month"), "print"))


def refresh_account_months(published: PublishedTables, tables: RecoveryTables) -> list[str]:
    """Publish the account-month table of ``tables`` over all channels; return the months that were written.

    The first run writes all months. A changed account or borrower changes all of them too.
    """
    months, horizon, rollups = tables.all_channels
    prints = [_fingerprint(r.filter("month_start is not null"), str(i), "month_start") for i, r in enumerate(rollups)]
    found = reduce(DataFrame.union, [*prints, _fingerprint(tables.dim_account, "accounts"),
                                     months.select(F.col("month_start").cast("string"), F.lit("observed"))]).collect()  # some for each month
    accounts = [r.print for r in found if r.month is None]
    now = {m: sorted([r.print for r in found if r.month == m] + accounts) for m in sorted({r.month for r in found} - {None})}
    change = published.change()
    notes = change.contents.get(TABLE, {}).get("notes", {})
    before = notes.get("fingerprints", {})
    stale = [m for m in now if now[m] != before.get(m)]
    through = horizon.first()[0]
    through = None if through is None else through.isoformat()
    if not stale and now.keys() == before.keys() and through == notes.get("observed_through"):
        return []
    some = F.col("month_start").isin([dt.date.fromisoformat(m) for m in stale]) if stale else F.lit(False)
    rows = golden_account_month(tables.dim_account, months.filter(some), horizon, rollups).drop("is_complete_month", "observed_through")
    change.write(TABLE, rows, part=F.col("month_start").cast("string"), keep=[m for m in now if m not in stale and m in change.contents.get(TABLE, {}).get("parts", {})],
                 checks=Checks(unique=["month_start", "account_row_id"]), notes={"fingerprints": now, "observed_through": through})
    change.publish()
    return stale


def read_account_months(published: PublishedTables, version: int | None = None) -> DataFrame:
    """The account-month table as published, with its latest observed day and the months that were complete by then."""
    rows = published.read(TABLE, version)
    through = published.contents(version)[TABLE]["notes"]["observed_through"]
    first = rows.columns.index("targeted_flag")
    rows = rows.withColumn("observed_through", F.lit(through).cast("date"))
    return rows.select(*rows.columns[:first], complete_month().alias("is_complete_month"), "observed_through",
                       *[c for c in rows.columns[first:] if c != "observed_through"])


def changes_between(published: PublishedTables, old: int, new: int) -> DataFrame:
    """Per month: accounts whose activity differs between two versions, and the recovery in both.

    An account without a row for a month had no activity in it.
    """
    before, after = (published.contents(v)[TABLE]["parts"] for v in (old, new))
    touched = [m for m in sorted(before.keys() | after.keys()) if before.get(m) != after.get(m)]
    sums = [published.read(TABLE, v).groupBy("month_start").agg(F.sum("successful_recovery").alias("sum")).withColumn("at", F.lit(v))
            for v in (old, new)]
    part = lambda v: F.coalesce(F.sum(F.when(F.col("at") == v, F.col("sum"))), F.lit(0)).cast("decimal(38,2)")
    recovery = sums[0].union(sums[1]).groupBy("month_start").agg(part(old).alias("recovery_before"), part(new).alias("recovery_after"))
    schema = published.read(TABLE, new).schema
    measures = schema.fields[schema.fieldNames().index("targeted_flag"):-1]  # the last column is the account row
    idle = F.xxhash64(*[F.lit(None if f.name in NULLABLE_MEASURES else 0).cast(f.dataType) for f in measures])
    state = lambda v: (published.read(TABLE, v, touched).select(*KEYS, "account_row_id", F.xxhash64(*[f.name for f in measures]).alias("state"))
                       .withColumn("at", F.lit(v)))
    seen = lambda v: F.coalesce(F.max(F.when(F.col("at") == v, F.col("state"))), idle)
    changed = (state(old).union(state(new)).groupBy(*KEYS, "account_row_id").agg((seen(old) != seen(new)).alias("changed"))
               .filter("changed").groupBy("month_start").agg(F.count_distinct("account_id").alias("changed_accounts")))
    return recovery.join(changed, "month_start", "left").select(
        "month_start", F.coalesce("changed_accounts", F.lit(0)).cast("bigint").alias("changed_accounts"), "recovery_before", "recovery_after")
