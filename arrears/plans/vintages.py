"""Recovery as it was known at earlier month ends.

A claim is made on the data of its day. Copies and corrections of payments that arrive later can
replace or remove a payment, so a month's recovery keeps changing. Instead of
cleaning all payments again for every month end, each payment id gets a state
for each month end after which rows of it arrived. Only changes of state are
added up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.measures import code_is
from arrears.operators.dedupe import conflict_expr
from arrears.operators.linking import link_accounts
from arrears.operators.staging import stage
from arrears.operators.storage import written
from arrears.plans.events import PAYMENT_CRITICAL
from arrears.plans.staging import stage_spec

MONEY = "decimal(38,2)"


def payment_states(payments: DataFrame) -> DataFrame:
    """What was known of each payment id: its best copy, from ``from_date`` on and before ``to_date`` (null: still). Left out while copies conflict."""
    arrivals = Window.partitionBy("payment_id").orderBy("report_date")
    known = arrivals.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    best = F.max(F.struct(F.col("payment_reference").isNotNull(), "_row_id", "account_id", "borrower_id", "event_at", "amount", "payment_status"))
    rows = (payments.filter(F.col("payment_id").isNotNull() & F.col("report_date").isNotNull())
            .withColumns({"_conflict": conflict_expr(payments, PAYMENT_CRITICAL, known), "_best": best.over(known),
                          "to_date": F.lead("report_date").over(arrivals)}))
    # Rows that arrived in the same month share a state; the last of them knows when the next one begins.
    last = F.col("to_date").isNull() | (F.col("to_date") != F.col("report_date"))
    return rows.filter(last & ~F.col("_conflict")).select(F.col("report_date").alias("from_date"), "to_date", "_best.*")


def recovery_vintages(raw_payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per ``report_date`` and month: payments, payers and recovery as known then, and the ``revision`` since the report date before.

    Report dates are the first days after months in which payments were loaded. Rows without a load time are in no report.
    """
    payments = (stage(raw_payments, stage_spec("raw_payments"), ("_row_id", "_ingested_at"))
                .withColumn("report_date", F.add_months(F.trunc("_ingested_at", "month"), 1)))
    paid = link_accounts(payment_states(payments).filter(code_is("payment_status", "SUCCESS")), accounts).filter(F.col("month_start").isNotNull())
    # Written, so that the busiest account's partition can be split in the join.
    paid = written(paid.select("month_start", "account_id", "from_date", "to_date", F.coalesce("amount", F.lit(0)).cast(MONEY).alias("amount")), "payment-states")
    change = lambda date, sign: F.struct(F.col(date).alias("report_date"), F.lit(sign).alias("payments"), (F.col("amount") * sign).cast(MONEY).alias("revision"))
    total = lambda c, kind: F.sum(c).cast(kind).alias(c)
    by_account = (paid.select("month_start", "account_id", F.inline(F.array(change("from_date", 1), change("to_date", -1))))
                  .filter(F.col("report_date").isNotNull())
                  .groupBy("month_start", "account_id", "report_date").agg(total("payments", "long"), total("revision", MONEY)))
    held = F.sum("payments").over(Window.partitionBy("month_start", "account_id").orderBy("report_date"))
    came_or_left = (held > 0).cast("long") - (held > F.col("payments")).cast("long")
    changes = (by_account.withColumn("payers", came_or_left).groupBy("month_start", "report_date")
               .agg(total("payments", "long"), total("payers", "long"), total("revision", MONEY)))
    dates = payments.agg(F.collect_set("report_date").alias("dates"))  # one row, a date for each month
    so_far = Window.partitionBy("month_start").orderBy("report_date")
    known = lambda c, kind: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(kind)
    return (changes.select("month_start").distinct().crossJoin(F.broadcast(dates)).select("month_start", F.explode("dates").alias("report_date"))
            .join(changes, ["month_start", "report_date"], "left")
            .select("report_date", "month_start", known("payments", "long").alias("payments"), known("payers", "long").alias("payers"),
                    known("revision", MONEY).alias("recovery"), F.coalesce("revision", F.lit(0)).cast(MONEY).alias("revision"))
            .filter(F.col("payments") > 0))
