"""Master tables: accounts, borrowers, agents, campaigns, vendors and the account dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.operators.survivorship import survive_master

# Days-past-due buckets by exclusive upper bound; anything else (null included) is the last bucket.
DPD_BUCKETS = [(30, "DPD_00_29"), (60, "DPD_30_59"), (90, "DPD_60_89"), (180, "DPD_90_179")]
DPD_LAST_BUCKET = "DPD_180_PLUS"


def dpd_bucket(dpd: str = "dpd"):
    expr = None
    for bound, label in DPD_BUCKETS:
        cond = F.col(dpd) < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DPD_LAST_BUCKET))


def clean_accounts(stg_accounts: DataFrame) -> DataFrame:
    """Staged accounts plus ``dpd_bucket``; one row per staged row, repeated ids kept."""
    return stg_accounts.select(
        "_row_id", "account_id", "borrower_id", "loan_type", "principal_amount", "outstanding_amount", "dpd",
        dpd_bucket("dpd").alias("dpd_bucket"), "risk_segment", "status", "opened_at", "timezone",
        "schema_version")


def clean_borrowers(stg_borrowers: DataFrame) -> DataFrame:
    """Latest version per borrower id, with version and profile counts and a conflict flag."""
    order = [F.coalesce("updated_at", "created_at"), F.col("created_at"), F.col("_row_id")]
    out = survive_master(stg_borrowers, "borrower_id", ["name", "phone", "email", "city", "state"], order,
                         "borrower_conflict_flag")
    return out.select("borrower_id", "name", "phone", "email", "city", "state", "created_at", "updated_at",
                      "source_row_count", "distinct_profile_count", "borrower_conflict_flag")


def clean_agents(stg_agents: DataFrame) -> DataFrame:
    """Latest version per agent id, with version and profile counts and a conflict flag."""
    order = [F.coalesce("updated_at", "joined_at"), F.col("joined_at"), F.col("_row_id")]
    out = survive_master(stg_agents, "agent_id",
                         ["employee_code", "agent_name", "vendor_id", "team", "status", "joined_at"], order,
                         "agent_conflict_flag")
    return out.select("agent_id", "employee_code", "agent_name", "vendor_id", "team", "status", "joined_at",
                      "updated_at", "source_row_count", "distinct_profile_count", "agent_conflict_flag")


def clean_campaigns(stg_campaigns: DataFrame) -> DataFrame:
    """Campaign definitions as staged (not deduplicated)."""
    return stg_campaigns.select("campaign_id", "campaign_name", "channel", "strategy_version", "start_at",
                                "target_definition", "end_at")


def clean_vendors(stg_vendors: DataFrame) -> DataFrame:
    """Telephony vendors as staged (not deduplicated)."""
    return stg_vendors.select("vendor_id", "vendor_name", "vendor_account_id", "timezone", "status",
                              "schema_version")


def dim_account(accounts: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Every clean account row with its surviving borrower's name, place and conflict flag.

    Borrower masters hold one row per id, so the left join never multiplies accounts.
    """
    b = borrowers.select(F.col("borrower_id").alias("_bid"), F.col("name").alias("borrower_name"), "city", "state",
                         "borrower_conflict_flag", F.col("source_row_count").alias("borrower_master_versions"))
    j = accounts.join(b, accounts["borrower_id"] == b["_bid"], "left")
    return j.select("_row_id", "account_id", "borrower_id", "loan_type", "principal_amount", "outstanding_amount",
                    "dpd", "dpd_bucket", "risk_segment", F.col("status").alias("account_status"), "opened_at",
                    F.col("timezone").alias("account_timezone"), "schema_version", "borrower_name", "city", "state",
                    "borrower_conflict_flag", "borrower_master_versions")
