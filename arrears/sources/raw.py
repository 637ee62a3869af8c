"""Raw collection loads.

Every business column of a raw load is text, exactly as delivered. Each load
also carries ``_row_id`` (load order, the last tie-break of every dedupe) and
``_ingested_at`` (wall-clock load time). The column lists below are the fixed
delivery layout of each load; readers select exactly these columns so that a
scan reads nothing else and a load with extra columns still yields the same
schema.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.sources.records import csv_records

# Business columns of each raw load, in delivery order.
RAW_COLUMNS: dict[str, list[str]] = {
    "raw_borrowers": ["borrower_id", "name", "phone", "email", "city", "created_at", "updated_at", "state"],
    "raw_accounts": ["account_id", "borrower_id", "loan_type", "principal_amount", "outstanding_amount", "dpd",
                     "risk_segment", "status", "opened_at", "timezone", "schema_version"],
    "raw_agents": ["agent_id", "employee_code", "agent_name", "vendor_id", "team", "status", "joined_at",
                   "updated_at"],
    "raw_agent_sessions": ["session_id", "agent_id", "login_at", "channel", "device_id", "timezone", "logout_at"],
    "raw_campaigns": ["campaign_id", "campaign_name", "channel", "strategy_version", "start_at",
                      "target_definition", "end_at"],
    "raw_daily_targeting": ["target_id", "account_id", "campaign_id", "target_date", "priority",
                            "recommended_channel", "status"],
    "raw_calls": ["call_id", "account_id", "borrower_id", "event_at", "agent_id", "campaign_id", "direction",
                  "vendor_id", "call_status", "duration_sec", "timezone"],
    "raw_call_attempts": ["attempt_id", "account_id", "borrower_id", "event_at", "call_id", "agent_id",
                          "attempt_no", "vendor_id", "attempt_status"],
    "raw_call_dispositions": ["disposition_id", "account_id", "borrower_id", "event_at", "call_id", "agent_id",
                              "disposition_code", "disposition_version"],
    "raw_whatsapp_events": ["whatsapp_event_id", "account_id", "borrower_id", "event_at", "message_id",
                            "event_type", "template_code", "provider_id"],
    "raw_sms_events": ["sms_event_id", "account_id", "borrower_id", "event_at", "message_id", "event_type",
                       "template_code", "provider_id"],
    "raw_field_visits": ["visit_id", "account_id", "borrower_id", "event_at", "agent_id", "visit_type", "outcome",
                         "latitude", "longitude", "scheduled_at"],
    "raw_promises_to_pay": ["ptp_id", "account_id", "borrower_id", "event_at", "agent_id", "promised_amount",
                            "promised_date", "status", "source"],
    "raw_payments": ["payment_id", "account_id", "borrower_id", "event_at", "payment_reference", "amount",
                     "payment_status", "payment_method", "provider_id"],
    "raw_vendor_telephony": ["vendor_id", "vendor_name", "vendor_account_id", "timezone", "status",
                             "schema_version"],
    "raw_complaints": ["complaint_id", "account_id", "borrower_id", "event_at", "complaint_type", "severity",
                       "status", "source", "resolution_at"],
    "raw_account_status_history": ["history_id", "account_id", "borrower_id", "event_at", "status", "changed_by",
                                   "source", "recorded_at"],
}

# Loads delivered as parquet next to each other; the analytics chain reads these.
CORE_LOADS = [
    "raw_borrowers", "raw_accounts", "raw_agents", "raw_agent_sessions", "raw_campaigns", "raw_daily_targeting",
    "raw_calls", "raw_call_dispositions", "raw_whatsapp_events", "raw_promises_to_pay", "raw_payments",
    "raw_complaints",
]


def raw_schema(table: str) -> T.StructType:
    """All-text schema of a raw load, with ``_row_id`` and ``_ingested_at``."""
    fields = [T.StructField("_row_id", T.LongType(), False)]
    fields += [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]]
    fields.append(T.StructField("_ingested_at", T.TimestampNTZType(), True))
    return T.StructType(fields)


def table_path(src_dir: str, table: str) -> str:
    return os.path.join(src_dir, f"{table}.parquet")


def read_raw(spark: SparkSession, src_dir: str, table: str) -> DataFrame:
    """Read one raw load with its fixed all-text column list.

    Business columns are selected by name and cast to text, so a delivery that
    typed a column (or added columns) still lands in the raw layout.
    """
    df = spark.read.parquet(table_path(src_dir, table))
    cols = [F.col("_row_id").cast("bigint").alias("_row_id")]
    cols += [F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[table]]
    cols.append(F.col("_ingested_at").cast("timestamp_ntz").alias("_ingested_at"))
    return df.select(*cols)


def read_raw_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a CSV delivery of one load: a file or folder of files, gzipped or not, with the load's business columns.

    Files have a header line, commas, and double quotes around values that need
    them; a quote inside a value is doubled, and quoted values may hold line breaks. Many tasks read a large file, unless it is gzipped.

    ``_row_id`` gives the load order: files by name, then lines. It is unique but has gaps.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])
    values = F.from_csv("record", schema.simpleString()[len("struct<"):-1].replace(":", " "), {"quote": '"', "escape": '"'})
    return (csv_records(spark, path).select("place", values.alias("_values"))
            .select(F.col("place").alias("_row_id"), *[F.col("_values")[c].alias(c) for c in RAW_COLUMNS[table]],
                    F.localtimestamp().alias("_ingested_at")))


def import_csv_delivery(spark: SparkSession, deliveries: dict[str, str], target: str) -> None:
    """Load CSV deliveries, ``{table: path}``, into ``target``, a folder that every report can then read."""
    for table, path in deliveries.items():
        read_raw_csv(spark, path, table).write.option("compression", "zstd").parquet(table_path(target, table))


def source_row_counts(spark: SparkSession, src_dir: str, tables: list[str] | None = None) -> DataFrame:
    """One row per raw load: its name and row count (copies and blank rows included)."""
    tables = tables or CORE_LOADS
    parts = [read_raw(spark, src_dir, t).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), "rows") for t in tables]
    return reduce(DataFrame.unionByName, parts)
