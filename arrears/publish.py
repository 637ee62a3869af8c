"""Publish every table of one folder of raw loads.

Tables: the typed staging tables, the masters, the quarantine lists, the clean
event tables, the account-month tables and the counterfactual panel
(parted by month), and the targeted account-month table. All change at once:
readers (``PublishedTables(spark, target).read(name)``) see the last complete run. ``--enforce`` publishes
nothing if ids repeat, clean payments are negative or missing, or rows name unknown accounts.

    python -m arrears.publish --source DIR --target DIR [--enforce]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from arrears import reports
from arrears.operators.versions import Checks, PublishedTables
from arrears.sources.raw import CORE_LOADS

# Published tables and the column that parts them (None: a single part).
PUBLISHED = {
    "clean_accounts": None, "clean_borrowers": None, "clean_agents": None, "clean_campaigns": None,
    "dim_account": None, "clean_agent_sessions": None, "clean_daily_targeting": None,
    "payment_conflicts": None, "call_conflicts": None, "whatsapp_conflicts": None,
    "clean_payments": None, "clean_calls": None, "clean_whatsapp_events": None, "clean_promises_to_pay": None,
    "clean_complaints": None, "clean_call_dispositions": None,
    "golden_account_month": "month_start", "counterfactual_panel": "month_start",
    "targeted_account_month": "month",
}


# What must hold for a table, checked while it is written.
CHECKS = {
    "clean_accounts": Checks(unique=["account_id"]),
    "clean_payments": Checks(unique=["payment_id"], not_negative=["amount"], filled=True),
    "clean_calls": Checks(unique=["call_id"]),
    "clean_whatsapp_events": Checks(unique=["whatsapp_event_id"]),
}


def publish(spark: SparkSession, source: str, target: str, enforce: bool = False) -> list[str]:
    """Publish all tables of ``source`` in ``target``; return their names."""
    if enforce:
        reports.account_fk_checks(spark, source, enforce=True)
    change = PublishedTables(spark, target).change()
    staged = {"stage_" + raw.removeprefix("raw_"): None for raw in CORE_LOADS}
    for name, part in (staged | PUBLISHED).items():
        change.write(name, getattr(reports, name)(spark, source), None if part is None else F.col(part).cast("string"),
                     checks=CHECKS.get(name) if enforce else None)
    change.publish()
    return [*staged, *PUBLISHED]


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--source", required=True, help="folder holding the raw_*.parquet loads")
    ap.add_argument("--target", required=True, help="folder of published tables")
    ap.add_argument("--enforce", action="store_true", help="stop on a failed contract check")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName("arrears-publish").getOrCreate()
    for name in publish(spark, args.source, args.target, args.enforce):
        print(name)


if __name__ == "__main__":
    main()
