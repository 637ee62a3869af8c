"""Wiring of the layers for one source folder.

``RecoveryTables`` builds every layer lazily from the raw loads of one folder:
staging, masters, quarantine lists, clean events, rollups and the
account-month table. DataFrames are built once per session and folder and
shared by every report, so Spark sees one plan per table.

Heavily reused layers are written as parquet to the shared checkpoint folder
(``spark.checkpoint.dir``) and read back. That cuts their lineage, lets later
jobs (and retried tasks after a lost executor) start from the written table, and
makes the account join the last step before a write, where adaptive execution
can split the busiest account. When a load changes, the tables of its folder are
built anew and the replaced ones are deleted.
"""

from __future__ import annotations

import atexit
import os
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.operators.storage import checkpoint_root, file_system
from arrears.plans import events as ev
from arrears.plans import golden as gd
from arrears.plans import masters as ms
from arrears.plans.staging import stage_table
from arrears.sources.raw import RAW_COLUMNS, read_raw, table_path

# Loads that describe things rather than events; they are always read whole.
MASTERS = {"raw_accounts", "raw_borrowers", "raw_agents", "raw_campaigns", "raw_vendor_telephony"}


class RecoveryTables:
    """All layers of the recovery model over one folder of raw loads.

    ``loaded_before`` (a timestamp) leaves out events and work-list rows that were loaded later.
    """

    def __init__(self, spark: SparkSession, src_dir: str, loaded_before: str | None = None):
        self.spark = spark
        self.src_dir = src_dir
        self.loaded_before = loaded_before
        self._staged: dict[str, DataFrame] = {}

    # ------------------------------------------------------------ plumbing
    @cached_property
    def store(self) -> str:
        """A new folder for the written layers, deleted by ``delete`` or when the process ends."""
        path = os.path.join(checkpoint_root(self.spark), f"recovery-tables-{uuid.uuid4().hex[:12]}")
        atexit.register(self.delete)
        return path

    def delete(self) -> None:
        """Delete the written layers; DataFrames that read them can no longer run."""
        if "store" in self.__dict__ and self.spark.sparkContext._jsc is not None:  # the session still runs
            files, path = file_system(self.spark, self.store)
            files.delete(path, True)

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write a layer that several others read: each prunes different columns, so Spark would compute it anew for each.

        Rows stay where they are computed; parting them by month would sort them all.
        """
        path = os.path.join(self.store, name)
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path).select(*df.columns)

    def raw(self, table: str) -> DataFrame:
        rows = read_raw(self.spark, self.src_dir, table)
        if self.loaded_before is None or table in MASTERS:
            return rows
        return rows.filter(F.col("_ingested_at") < F.lit(self.loaded_before).cast("timestamp_ntz"))

    def staged(self, table: str) -> DataFrame:
        if table not in self._staged:
            self._staged[table] = stage_table(self.raw(table), table)
        return self._staged[table]

    # ------------------------------------------------------------ masters
    @cached_property
    def clean_accounts(self) -> DataFrame:
        return ms.clean_accounts(self.staged("raw_accounts"))

    @cached_property
    def clean_borrowers(self) -> DataFrame:
        return ms.clean_borrowers(self.staged("raw_borrowers"))

    @cached_property
    def clean_agents(self) -> DataFrame:
        return ms.clean_agents(self.staged("raw_agents"))

    @cached_property
    def clean_campaigns(self) -> DataFrame:
        return ms.clean_campaigns(self.staged("raw_campaigns"))

    @cached_property
    def dim_account(self) -> DataFrame:
        return ms.dim_account(self.clean_accounts, self.clean_borrowers)

    # ------------------------------------------------------------ events
    @cached_property
    def clean_agent_sessions(self) -> DataFrame:
        return ev.clean_agent_sessions(self.staged("raw_agent_sessions"))

    @cached_property
    def clean_daily_targeting(self) -> DataFrame:
        return self._keep("clean_daily_targeting", ev.clean_daily_targeting(
            self.staged("raw_daily_targeting"), self.clean_accounts, self.clean_campaigns))

    @cached_property
    def payment_versions(self) -> DataFrame:
        return ev.payment_versions(self.staged("raw_payments"))

    @cached_property
    def payment_conflicts(self) -> DataFrame:
        return ev.payment_conflicts(self.payment_versions)

    @cached_property
    def clean_payments(self) -> DataFrame:
        return self._keep("clean_payments", ev.clean_payments(self.payment_versions, self.clean_accounts))

    @cached_property
    def call_versions(self) -> DataFrame:
        return ev.call_versions(self.staged("raw_calls"))

    @cached_property
    def call_conflicts(self) -> DataFrame:
        return ev.call_conflicts(self.call_versions)

    @cached_property
    def clean_calls(self) -> DataFrame:
        return self._keep("clean_calls", ev.clean_calls(self.call_versions, self.clean_accounts))

    @cached_property
    def whatsapp_versions(self) -> DataFrame:
        return ev.whatsapp_versions(self.staged("raw_whatsapp_events"))

    @cached_property
    def whatsapp_conflicts(self) -> DataFrame:
        return ev.whatsapp_conflicts(self.whatsapp_versions)

    @cached_property
    def clean_whatsapp_events(self) -> DataFrame:
        return self._keep("clean_whatsapp_events",
                          ev.clean_whatsapp_events(self.whatsapp_versions, self.clean_accounts))

    @cached_property
    def clean_promises_to_pay(self) -> DataFrame:
        return self._keep("clean_promises_to_pay",
                          ev.clean_promises_to_pay(self.staged("raw_promises_to_pay"), self.clean_accounts))

    @cached_property
    def clean_complaints(self) -> DataFrame:
        return self._keep("clean_complaints", ev.clean_complaints(self.staged("raw_complaints"), self.clean_accounts))

    @cached_property
    def clean_call_dispositions(self) -> DataFrame:
        return ev.clean_call_dispositions(self.staged("raw_call_dispositions"), self.clean_accounts,
                                          self.clean_calls)

    # ------------------------------------------------------------ account-month
    def dated_events(self) -> list[tuple[DataFrame, str]]:
        return [(self.clean_daily_targeting, "target_date"), (self.clean_payments, "event_date_ist"),
                (self.clean_calls, "event_date_ist"), (self.clean_whatsapp_events, "event_date_ist"),
                (self.clean_promises_to_pay, "event_date_ist"), (self.clean_complaints, "event_date_ist")]

    @cached_property
    def data_horizon(self) -> DataFrame:
        return gd.data_horizon(self.dated_events())

    @cached_property
    def observed_months(self) -> DataFrame:
        return gd.observed_months([df for df, _ in self.dated_events()])

    @cached_property
    def targeting_rollup(self) -> DataFrame:
        return gd.targeting_rollup(self.clean_daily_targeting)

    @cached_property
    def call_rollup(self) -> DataFrame:
        return gd.call_rollup(self.clean_calls)

    @cached_property
    def whatsapp_rollup(self) -> DataFrame:
        return gd.whatsapp_rollup(self.clean_whatsapp_events)

    @cached_property
    def ptp_rollup(self) -> DataFrame:
        return gd.ptp_rollup(self.clean_promises_to_pay)

    @cached_property
    def payment_rollup(self) -> DataFrame:
        return gd.payment_rollup(self.clean_payments)

    @cached_property
    def complaint_rollup(self) -> DataFrame:
        return gd.complaint_rollup(self.clean_complaints)

    @cached_property
    def rollups(self) -> list[DataFrame]:
        return [self.targeting_rollup, self.call_rollup, self.whatsapp_rollup, self.ptp_rollup, self.payment_rollup,
                self.complaint_rollup]

    @cached_property
    def golden_account_month(self) -> DataFrame:
        return self._keep("golden_account_month", gd.golden_account_month(
            self.dim_account, self.observed_months, self.data_horizon, self.rollups))

    # ------------------------------------------------------------ with text messages and field visits
    @cached_property
    def clean_sms_events(self) -> DataFrame:
        return self._keep("clean_sms_events", ev.clean_sms_events(self.staged("raw_sms_events"), self.clean_accounts))

    @cached_property
    def clean_field_visits(self) -> DataFrame:
        return self._keep("clean_field_visits", ev.clean_field_visits(self.staged("raw_field_visits"), self.clean_accounts))

    @cached_property
    def all_channels(self) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
        """Observed months, data horizon and rollups over every channel."""
        events = [*self.dated_events(), (self.clean_sms_events, "event_date_ist"), (self.clean_field_visits, "event_date_ist")]
        return (gd.observed_months([df for df, _ in events]), gd.data_horizon(events),
                [*self.rollups, gd.sms_rollup(self.clean_sms_events), gd.field_rollup(self.clean_field_visits)])

    @cached_property
    def account_month_all_channels(self) -> DataFrame:
        return self._keep("account_month_all_channels", gd.golden_account_month(self.dim_account, *self.all_channels))


def load_versions(spark: SparkSession, src_dir: str) -> tuple:
    """Bytes, number of files and time of the last change of each raw load in a folder."""
    versions = []
    for table in RAW_COLUMNS:
        files, path = file_system(spark, table_path(src_dir, table))
        if files.exists(path):
            content = files.getContentSummary(path)
            versions.append((table, content.getLength(), content.getFileCount(),
                             files.getFileStatus(path).getModificationTime()))
    return tuple(versions)


_REGISTRY: dict[tuple, tuple[tuple, RecoveryTables]] = {}


def tables_for(spark: SparkSession, src_dir: str) -> RecoveryTables:
    """The shared ``RecoveryTables`` of a session and folder, built anew once a load has changed.

    DataFrames obtained before the change may read deleted tables: ask for the report again.
    """
    key = (spark.sparkContext.applicationId, id(spark), src_dir)
    versions = load_versions(spark, src_dir)
    known, tables = _REGISTRY.get(key, (None, None))
    if known != versions:
        if tables is not None:
            tables.delete()
        tables = RecoveryTables(spark, src_dir)
        _REGISTRY[key] = (versions, tables)
    return tables
