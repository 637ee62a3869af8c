"""Entry points: one function per published table or report.

Every function takes a Spark session and the folder holding the raw loads
(``raw_*.parquet``) and returns a lazy DataFrame. Shared layers come from one
``RecoveryTables`` per session and folder, so running several reports in one
session builds each layer once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.operators.storage import new_folder
from arrears.operators.versions import PublishedTables
from arrears.plans import activity, attribution, checks, claim, conflicts, drivers, events, identity, marts, masters, models
from arrears.plans import matching, outlook, panel, quality, refresh, scenarios, targeted, vintages
from arrears.plans.staging import stage_table
from arrears.plans.tables import RecoveryTables, tables_for
from arrears.sources.raw import RAW_COLUMNS, import_csv_delivery, read_raw
from arrears.sources.raw import source_row_counts as _source_row_counts


def _t(spark: SparkSession, src_dir: str):
    return tables_for(spark, src_dir)


# ------------------------------------------------------------------ sources and staging
def source_row_counts(spark: SparkSession, src_dir: str) -> DataFrame:
    """Row count of each raw load."""
    return _source_row_counts(spark, src_dir)


def _stage(table: str):
    def run(spark: SparkSession, src_dir: str) -> DataFrame:
        return _t(spark, src_dir).staged(table)
    run.__name__ = "stage_" + table.removeprefix("raw_")
    run.__doc__ = f"Typed, trimmed rows of {table}, one per raw row."
    return run


stage_borrowers = _stage("raw_borrowers")
stage_accounts = _stage("raw_accounts")
stage_agents = _stage("raw_agents")
stage_agent_sessions = _stage("raw_agent_sessions")
stage_campaigns = _stage("raw_campaigns")
stage_daily_targeting = _stage("raw_daily_targeting")
stage_calls = _stage("raw_calls")
stage_call_dispositions = _stage("raw_call_dispositions")
stage_whatsapp_events = _stage("raw_whatsapp_events")
stage_promises_to_pay = _stage("raw_promises_to_pay")
stage_payments = _stage("raw_payments")
stage_complaints = _stage("raw_complaints")


# ------------------------------------------------------------------ masters and clean events
def _layer(name: str, doc: str):
    def run(spark: SparkSession, src_dir: str) -> DataFrame:
        return getattr(_t(spark, src_dir), name)
    run.__name__ = name
    run.__doc__ = doc
    return run


clean_accounts = _layer("clean_accounts", "Staged accounts with a days-past-due bucket; duplicates kept.")
clean_borrowers = _layer("clean_borrowers", "Latest borrower version per id with profile-conflict flag.")
clean_agents = _layer("clean_agents", "Latest agent version per id with profile-conflict flag.")
clean_campaigns = _layer("clean_campaigns", "Campaign definitions as staged.")
dim_account = _layer("dim_account", "Account rows with their surviving borrower's name, place and conflict flag.")
clean_agent_sessions = _layer("clean_agent_sessions", "Agent sessions in IST with session hours.")
clean_daily_targeting = _layer("clean_daily_targeting", "Work-list rows with campaign window and rule checks.")
payment_conflicts = _layer("payment_conflicts", "Quarantined payment ids.")
call_conflicts = _layer("call_conflicts", "Quarantined call ids.")
whatsapp_conflicts = _layer("whatsapp_conflicts", "Quarantined WhatsApp event ids.")
clean_payments = _layer("clean_payments", "Deduplicated, linked payments in IST.")
clean_calls = _layer("clean_calls", "Deduplicated, linked calls in IST by the call's own zone.")
clean_whatsapp_events = _layer("clean_whatsapp_events", "Deduplicated, linked WhatsApp events in IST.")
clean_promises_to_pay = _layer("clean_promises_to_pay", "Promises linked to accounts, in IST.")
clean_complaints = _layer("clean_complaints", "Complaints linked to accounts, in IST.")
clean_call_dispositions = _layer("clean_call_dispositions", "Call outcomes with normalised codes and link flag.")
data_horizon = _layer("data_horizon", "Last observed IST date over targeting and event tables.")
observed_months = _layer("observed_months", "Distinct months with any targeting or event.")
targeting_rollup = _layer("targeting_rollup", "Targeting measures per account and month.")
call_rollup = _layer("call_rollup", "Call measures per account and month.")
whatsapp_rollup = _layer("whatsapp_rollup", "WhatsApp measures per account and month.")
ptp_rollup = _layer("ptp_rollup", "Promise-to-pay measures per account and month.")
payment_rollup = _layer("payment_rollup", "Payment measures per account and month.")
complaint_rollup = _layer("complaint_rollup", "Complaint measures per account and month.")
golden_account_month = _layer("golden_account_month", "One row per account row and observed month.")


# ------------------------------------------------------------------ marts
def agent_hours_monthly(spark: SparkSession, src_dir: str) -> DataFrame:
    """Total agent session hours per IST month."""
    return marts.agent_hours_monthly(_t(spark, src_dir).clean_agent_sessions)


def monthly_recovery_kpis(spark: SparkSession, src_dir: str) -> DataFrame:
    """Monthly recovery, payer, targeting, contact, promise and productivity KPIs."""
    t = _t(spark, src_dir)
    return marts.monthly_recovery_kpis(t.golden_account_month, marts.agent_hours_monthly(t.clean_agent_sessions))


def interaction_account_days(spark: SparkSession, src_dir: str) -> DataFrame:
    """Distinct account-days with a two-way contact, per channel."""
    t = _t(spark, src_dir)
    return marts.interaction_account_days(t.clean_calls, t.clean_whatsapp_events)


def channel_conversion_7d(spark: SparkSession, src_dir: str, days: int = 7) -> DataFrame:
    """Share of contact days followed by a successful payment within seven days, per month and channel."""
    t = _t(spark, src_dir)
    return marts.channel_conversion_7d(interaction_account_days(spark, src_dir), t.clean_payments, days)


def vendor_calling(spark: SparkSession, src_dir: str) -> DataFrame:
    """Calls, contact rate and mean duration per month and vendor."""
    return marts.vendor_calling(_t(spark, src_dir).clean_calls)


def calling_hour(spark: SparkSession, src_dir: str) -> DataFrame:
    """Calls and contact rate per month and IST hour."""
    return marts.calling_hour(_t(spark, src_dir).clean_calls)


def agent_calling(spark: SparkSession, src_dir: str) -> DataFrame:
    """Calls and contact rate per month, agent and tenure at call time."""
    t = _t(spark, src_dir)
    return marts.agent_calling(t.clean_calls, t.clean_agents)


def agent_calling_evidence(spark: SparkSession, src_dir: str) -> DataFrame:
    """Agent calling mart labelled low-confidence where the agent master conflicts."""
    return marts.agent_calling_evidence(agent_calling(spark, src_dir))


def attempt_frequency(spark: SparkSession, src_dir: str) -> DataFrame:
    """Payer rate, recovery and complaint rate by monthly call-count bucket."""
    return marts.attempt_frequency(_t(spark, src_dir).golden_account_month)


def channel_conversion_evidence(spark: SparkSession, src_dir: str) -> DataFrame:
    """Seven-day conversion labelled as non-exclusive correlation, by month and channel."""
    return marts.channel_conversion_evidence(channel_conversion_7d(spark, src_dir))


def vendor_calling_evidence(spark: SparkSession, src_dir: str) -> DataFrame:
    """Vendor calling mart with its evidence label, best contact rate first within a month."""
    return marts.vendor_calling_evidence(vendor_calling(spark, src_dir))


def calling_hour_evidence(spark: SparkSession, src_dir: str) -> DataFrame:
    """Calling-hour mart with its evidence label."""
    return marts.calling_hour_evidence(calling_hour(spark, src_dir))


def attempt_frequency_evidence(spark: SparkSession, src_dir: str) -> DataFrame:
    """Attempt-frequency mart with its evidence label, buckets in call-count order."""
    return marts.attempt_frequency_evidence(attempt_frequency(spark, src_dir))


# ------------------------------------------------------------------ claim tests
def monthly_performance(spark: SparkSession, src_dir: str) -> DataFrame:
    """Month-by-month recovery performance used to test the growth claim."""
    return claim.monthly_performance(monthly_recovery_kpis(spark, src_dir))


def definition_sensitivity(spark: SparkSession, src_dir: str, base_month=claim.BASE_MONTH,
                           compare_month=claim.COMPARE_MONTH) -> DataFrame:
    """Base-to-compare recovery change under raw, deduplicated and IST payment definitions."""
    t = _t(spark, src_dir)
    return claim.definition_sensitivity(t.staged("raw_payments"), t.clean_payments, base_month, compare_month)


def metric_sensitivity(spark: SparkSession, src_dir: str, base_month=claim.BASE_MONTH,
                       compare_month=claim.COMPARE_MONTH) -> DataFrame:
    """Base vs compare value and relative change of six metrics."""
    return claim.metric_sensitivity(monthly_recovery_kpis(spark, src_dir), base_month, compare_month)


def denominator_sensitivity(spark: SparkSession, src_dir: str, base_month=claim.BASE_MONTH,
                            compare_month=claim.COMPARE_MONTH) -> DataFrame:
    """Payer conversion and recovery per account under three targeted populations."""
    t = _t(spark, src_dir)
    return claim.denominator_sensitivity(t.clean_daily_targeting, t.golden_account_month, base_month,
                                         compare_month)


def same_account_cohort(spark: SparkSession, src_dir: str, base_month=claim.BASE_MONTH,
                        compare_month=claim.COMPARE_MONTH) -> DataFrame:
    """Recovery per account for accounts targeted in both, only the base or only the compare month."""
    t = _t(spark, src_dir)
    return claim.same_account_cohort(t.clean_daily_targeting, t.golden_account_month, base_month, compare_month)


def portfolio_mix(spark: SparkSession, src_dir: str, base_month=claim.BASE_MONTH,
                  compare_month=claim.COMPARE_MONTH) -> DataFrame:
    """Targeted portfolio by DPD bucket, risk segment and loan type in both months."""
    return claim.portfolio_mix(_t(spark, src_dir).golden_account_month, base_month, compare_month)


def fixed_mix_decomposition(spark: SparkSession, src_dir: str, base_month=claim.BASE_MONTH,
                            compare_month=claim.COMPARE_MONTH) -> DataFrame:
    """Mix effect and within-segment effect of the targeted recovery change."""
    return claim.fixed_mix_decomposition(_t(spark, src_dir).golden_account_month, base_month, compare_month)


# ------------------------------------------------------------------ drivers
def segment_drivers(spark: SparkSession, src_dir: str) -> DataFrame:
    """Targeted recovery, payer rate and outstanding per complete month and portfolio segment."""
    return drivers.segment_drivers(_t(spark, src_dir).golden_account_month)


def geography_drivers(spark: SparkSession, src_dir: str) -> DataFrame:
    """Targeted recovery and payer rate per complete month, state and city."""
    return drivers.geography_drivers(_t(spark, src_dir).golden_account_month)


def campaign_performance(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per month and campaign: targeted accounts and same-month recovery, non-exclusive."""
    t = _t(spark, src_dir)
    return drivers.campaign_performance(t.clean_daily_targeting, t.golden_account_month)


def complaint_call_intensity(spark: SparkSession, src_dir: str) -> DataFrame:
    """Complaint, severe complaint and payer rates by monthly call intensity."""
    return drivers.complaint_call_intensity(_t(spark, src_dir).golden_account_month)


# ------------------------------------------------------------------ panel and scenarios
def counterfactual_panel(spark: SparkSession, src_dir: str, post_from=panel.POST_FROM) -> DataFrame:
    """Account-month panel with treatment, newly-targeted flag and prior history."""
    return panel.counterfactual_panel(_t(spark, src_dir).golden_account_month, post_from)


def identification_set(spark: SparkSession, src_dir: str, post_from=panel.POST_FROM) -> DataFrame:
    """The counterfactual panel in complete months."""
    return panel.identification_set(counterfactual_panel(spark, src_dir, post_from))


def strategy_version_share(spark: SparkSession, src_dir: str) -> DataFrame:
    """Share of each month's work-list rows by campaign strategy version."""
    return panel.strategy_version_share(_t(spark, src_dir).clean_daily_targeting)


def investment_scenarios(spark: SparkSession, src_dir: str) -> DataFrame:
    """Annualised clean recovery and the return of a 100 million rupee investment at 3, 5 and 7 percent lift."""
    return scenarios.investment_scenarios(monthly_recovery_kpis(spark, src_dir))


# ------------------------------------------------------------------ data quality
def record_reconciliation(spark: SparkSession, src_dir: str) -> DataFrame:
    """Raw-to-clean row reconciliation for six datasets."""
    t = _t(spark, src_dir)
    return quality.record_reconciliation([
        ("borrowers", t.raw("raw_borrowers"), t.staged("raw_borrowers"), "borrower_id", t.clean_borrowers),
        ("accounts", t.raw("raw_accounts"), t.staged("raw_accounts"), "account_id", t.clean_accounts),
        ("agents", t.raw("raw_agents"), t.staged("raw_agents"), "agent_id", t.clean_agents),
        ("calls", t.raw("raw_calls"), t.staged("raw_calls"), "call_id", t.clean_calls),
        ("payments", t.raw("raw_payments"), t.staged("raw_payments"), "payment_id", t.clean_payments),
        ("whatsapp_events", t.raw("raw_whatsapp_events"), t.staged("raw_whatsapp_events"), "whatsapp_event_id",
         t.clean_whatsapp_events)])


def payment_cleaning_impact(spark: SparkSession, src_dir: str) -> DataFrame:
    """Successful recovery before and after payment cleaning."""
    t = _t(spark, src_dir)
    return quality.payment_cleaning_impact(t.staged("raw_payments"), t.clean_payments)


def duplicate_payment_references(spark: SparkSession, src_dir: str) -> DataFrame:
    """Payment references shared by more than one clean payment row."""
    return quality.duplicate_payment_references(_t(spark, src_dir).clean_payments)


def borrower_mismatch_rates(spark: SparkSession, src_dir: str) -> DataFrame:
    """Share of clean event rows whose borrower id differs from the account master."""
    t = _t(spark, src_dir)
    return quality.borrower_mismatch_rates([
        ("calls", t.clean_calls), ("call_dispositions", t.clean_call_dispositions),
        ("whatsapp_events", t.clean_whatsapp_events), ("promises_to_pay", t.clean_promises_to_pay),
        ("payments", t.clean_payments), ("complaints", t.clean_complaints)])


def disposition_link_integrity(spark: SparkSession, src_dir: str) -> DataFrame:
    """How many dispositions link to a call on the same account, and whether attribution may rely on them."""
    return quality.disposition_link_integrity(_t(spark, src_dir).clean_call_dispositions)


def targeting_quality(spark: SparkSession, src_dir: str) -> DataFrame:
    """Campaign-window and static-rule conformity of all work-list rows."""
    return quality.targeting_quality(_t(spark, src_dir).clean_daily_targeting)


def master_conflict_rates(spark: SparkSession, src_dir: str) -> DataFrame:
    """Share of borrower and agent ids whose versions disagree."""
    t = _t(spark, src_dir)
    return quality.master_conflict_rates(t.clean_borrowers, t.clean_agents)


def timezone_impact(spark: SparkSession, src_dir: str) -> DataFrame:
    """Calls and payments whose calendar date or month changes in IST."""
    t = _t(spark, src_dir)
    return quality.timezone_impact([("calls", t.clean_calls), ("payments", t.clean_payments)])


LATE_TABLES = ["raw_calls", "raw_payments", "raw_whatsapp_events", "raw_call_dispositions", "raw_promises_to_pay",
               "raw_complaints"]


def late_arrival_profile(spark: SparkSession, src_dir: str) -> DataFrame:
    """How late rows are loaded after their event, per event table and month."""
    t = _t(spark, src_dir)
    return quality.late_arrival_profile([(n, t.raw(n)) for n in LATE_TABLES])


# ------------------------------------------------------------------ contracts
def key_uniqueness_checks(spark: SparkSession, src_dir: str, enforce: bool = False) -> DataFrame:
    """PASS/FAIL: clean accounts, payments, calls and WhatsApp events hold each id once."""
    t = _t(spark, src_dir)
    out = checks.key_uniqueness_checks([
        (t.clean_accounts, "account_id", "accounts_unique"), (t.clean_payments, "payment_id", "payments_unique"),
        (t.clean_calls, "call_id", "calls_unique"),
        (t.clean_whatsapp_events, "whatsapp_event_id", "whatsapp_unique")])
    return checks.enforce(out) if enforce else out


def payment_amount_check(spark: SparkSession, src_dir: str, enforce: bool = False) -> DataFrame:
    """PASS/FAIL: no clean payment has a negative amount (an empty table fails)."""
    out = checks.nonnegative(_t(spark, src_dir).clean_payments, "amount", "payments_nonnegative_amount")
    return checks.enforce(out) if enforce else out


def account_fk_checks(spark: SparkSession, src_dir: str, enforce: bool = False) -> DataFrame:
    """PASS/FAIL: targeting, payment and call rows name an existing account, after and before cleaning."""
    t = _t(spark, src_dir)
    out = checks.account_fk_checks([
        (t.clean_daily_targeting, "targeting_account_fk"), (t.clean_payments, "payments_account_fk"),
        (t.clean_calls, "calls_account_fk"), (t.staged("raw_daily_targeting"), "targeting_account_fk_staged"),
        (t.staged("raw_payments"), "payments_account_fk_staged"), (t.staged("raw_calls"), "calls_account_fk_staged")],
        t.clean_accounts)
    return checks.enforce(out) if enforce else out


def golden_shape_checks(spark: SparkSession, src_dir: str) -> DataFrame:
    """PASS/FAIL row count of the account-month table and each month's completeness status."""
    t = _t(spark, src_dir)
    return checks.golden_shape_checks(t.golden_account_month, t.clean_accounts)


# ------------------------------------------------------------------ targeted-account view
def targeted_account_month(spark: SparkSession, src_dir: str) -> DataFrame:
    """One row per targeted account and month with attributes and recovery (source clock)."""
    t = _t(spark, src_dir)
    return targeted.targeted_account_month(t.staged("raw_daily_targeting"), t.staged("raw_accounts"),
                                           t.staged("raw_payments"))


def targeted_monthly_kpis(spark: SparkSession, src_dir: str) -> DataFrame:
    """Monthly targeted accounts, recovery, payers and conversion."""
    return targeted.targeted_monthly_kpis(targeted_account_month(spark, src_dir))


def targeted_month_comparison(spark: SparkSession, src_dir: str, base_month=targeted.BASE_MONTH,
                              compare_month=targeted.COMPARE_MONTH) -> DataFrame:
    """Base vs compare month of five targeted KPIs with percent change."""
    return targeted.targeted_month_comparison(targeted_monthly_kpis(spark, src_dir), base_month, compare_month)


def targeted_same_account_change(spark: SparkSession, src_dir: str, base_month=targeted.BASE_MONTH,
                                 compare_month=targeted.COMPARE_MONTH) -> DataFrame:
    """Recovery per account in both months for accounts targeted in both."""
    return targeted.targeted_same_account_change(targeted_account_month(spark, src_dir), base_month, compare_month)


def targeted_mix_groups(spark: SparkSession, src_dir: str, base_month=targeted.BASE_MONTH,
                        compare_month=targeted.COMPARE_MONTH) -> DataFrame:
    """Base-only, both-month and new compare-month target groups."""
    return targeted.targeted_mix_groups(targeted_account_month(spark, src_dir), base_month, compare_month)


def targeted_risk_view(spark: SparkSession, src_dir: str, partial_month=targeted.PARTIAL_MONTH) -> DataFrame:
    """Recovery per target and conversion by risk segment before the partial month."""
    return targeted.targeted_risk_view(targeted_account_month(spark, src_dir), partial_month)


def targeted_dpd_view(spark: SparkSession, src_dir: str, partial_month=targeted.PARTIAL_MONTH) -> DataFrame:
    """Recovery per target and conversion by DPD band before the partial month."""
    return targeted.targeted_dpd_view(targeted_account_month(spark, src_dir), partial_month)


def monthly_recovery_trend(spark: SparkSession, src_dir: str, partial_month=targeted.PARTIAL_MONTH) -> DataFrame:
    """Monthly recovery from simply deduplicated payments with month-on-month and per-day change."""
    return targeted.monthly_recovery_trend(_t(spark, src_dir).staged("raw_payments"), partial_month)


def simple_call_contact_rate(spark: SparkSession, src_dir: str) -> DataFrame:
    """Monthly unique calls, answered calls and contact rate from whole-row deduplicated calls."""
    from arrears.sources.raw import RAW_COLUMNS
    return targeted.simple_call_contact_rate(_t(spark, src_dir).staged("raw_calls"), RAW_COLUMNS["raw_calls"])


def simple_quality_summary(spark: SparkSession, src_dir: str) -> DataFrame:
    """Duplicate payment ids, agent and borrower row vs id counts, raw borrower mismatch of payments and calls."""
    t = _t(spark, src_dir)
    return targeted.simple_quality_summary(t.staged("raw_payments"), t.staged("raw_agents"),
                                           t.staged("raw_borrowers"), t.staged("raw_calls"), t.staged("raw_accounts"))


# ------------------------------------------------------------------ activity and identity
def top_called_accounts(spark: SparkSession, src_dir: str, k: int = 100) -> DataFrame:
    """The accounts with the most clean calls in each month, with answered calls and recovery."""
    t = _t(spark, src_dir)
    return activity.top_called_accounts(t.clean_calls, t.clean_payments, k)


def approx_monthly_reach(spark: SparkSession, src_dir: str) -> DataFrame:
    """Approximate distinct accounts reached per month and channel, and distinct payers."""
    t = _t(spark, src_dir)
    return activity.approx_monthly_reach(marts.two_way_contacts(t.clean_calls, t.clean_whatsapp_events), t.clean_payments)


def approx_call_duration_quantiles(spark: SparkSession, src_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile call duration per month and vendor."""
    return activity.approx_call_duration_quantiles(_t(spark, src_dir).clean_calls)


def borrower_contact_clusters(spark: SparkSession, src_dir: str) -> DataFrame:
    """Borrower ids grouped by shared phone or e-mail across versions."""
    return identity.borrower_contact_clusters(_t(spark, src_dir).staged("raw_borrowers"))


# ------------------------------------------------------------------ account months over all channels
ALL_CHANNEL_COLUMNS = [
    "month_start", "account_id", "borrower_id", "outstanding_amount", "dpd_bucket", "risk_segment", "state", "is_complete_month",
    "observed_through", "targeted_flag", "target_rows", "max_priority", "calls_total", "answered_outbound_calls", "call_minutes",
    "whatsapp_events", "whatsapp_replied", "sms_events", "sms_messages", "sms_sent", "sms_delivered", "sms_clicked", "sms_failed",
    "field_visits", "field_contacted", "field_ptp", "field_paid", "field_wrong_address", "ptp_count", "promised_amount",
    "successful_payment_count", "successful_recovery", "payer_flag", "complaint_count"]


def account_month_all_channels(spark: SparkSession, src_dir: str) -> DataFrame:
    """The main columns of the account-month table with text messages and field visits; the written table holds all."""
    return _t(spark, src_dir).account_month_all_channels.select(*ALL_CHANNEL_COLUMNS)


def account_month_refresh(spark: SparkSession, src_dir: str, loaded_until: str = "2026-08-01 00:00:00",
                          target: str | None = None) -> DataFrame:
    """Publish the account months as of ``loaded_until`` in ``target``, bring them up to date with all later rows, and report what that changed per month."""
    published = PublishedTables(spark, target or new_folder(spark, "account-months"))
    refresh.refresh_account_months(published, RecoveryTables(spark, src_dir, loaded_until))
    old = published.latest()
    refresh.refresh_account_months(published, _t(spark, src_dir))
    return refresh.changes_between(published, old, published.latest())


def borrower_conflict_review(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per borrower id whose versions disagree: the chance that they are one person with changed details."""
    t = _t(spark, src_dir)
    return conflicts.same_person_probability(conflicts.other_versions(t.staged("raw_borrowers"), t.clean_borrowers), t.clean_borrowers)


def data_quality_report(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every data-quality figure over every event load, in one ordered table for sign-off."""
    t = _t(spark, src_dir)
    attempts, history = clean_call_attempts(spark, src_dir), clean_account_status_history(spark, src_dir)
    more = quality.borrower_mismatch_rates([
        ("call_attempts", attempts), ("sms_events", clean_sms_events(spark, src_dir)),
        ("field_visits", clean_field_visits(spark, src_dir)), ("account_status_history", history)])
    references = duplicate_payment_references(spark, src_dir).agg(
        F.count(F.lit(1)).alias("duplicate_payment_reference_groups"))
    links = quality.disposition_link_integrity(t.clean_call_dispositions).union(
        quality.disposition_link_integrity(attempts, "call_attempts"))
    return quality.quality_figures([
        ("record_reconciliation", record_reconciliation(spark, src_dir)),
        ("payment_cleaning_impact", payment_cleaning_impact(spark, src_dir)),
        ("duplicate_payment_references", references),
        ("borrower_mismatch_rates", borrower_mismatch_rates(spark, src_dir).union(more)),
        ("call_link_integrity", links),
        ("targeting_quality", targeting_quality(spark, src_dir)),
        ("master_conflict_rates", master_conflict_rates(spark, src_dir)),
        ("timezone_impact", timezone_impact(spark, src_dir)),
        ("account_status_history_checks", quality.status_history_anomalies(history))])


def csv_delivery_import(spark: SparkSession, deliveries: dict[str, str], target: str) -> DataFrame:
    """Load CSV deliveries, ``{table: path}``, into ``target`` and count the values of each column that arrive and fail to parse."""
    import_csv_delivery(spark, deliveries, target)
    return quality.value_counts([(table, read_raw(spark, target, table)) for table in RAW_COLUMNS if table in deliveries])


# ------------------------------------------------------------------ what led to a payment
def promise_fulfilment(spark: SparkSession, src_dir: str) -> DataFrame:
    """Each promise against the money received by its due date and against its recorded status."""
    t = _t(spark, src_dir)
    return attribution.promise_fulfilment(t.clean_promises_to_pay, t.clean_payments)


def _contacts(spark: SparkSession, src_dir: str) -> DataFrame:
    t = _t(spark, src_dir)
    return marts.interaction_account_days(t.clean_calls, t.clean_whatsapp_events, t.clean_sms_events, t.clean_field_visits)


def last_touch_recovery(spark: SparkSession, src_dir: str) -> DataFrame:
    """Monthly recovery credited once, to the channel of the last contact; needs the SMS and field-visit loads."""
    return attribution.last_touch_recovery(_contacts(spark, src_dir), _t(spark, src_dir).clean_payments)


def channel_path_attribution(spark: SparkSession, src_dir: str) -> DataFrame:
    """Recovery credited to channels by what would be lost without each; needs the SMS and field-visit loads."""
    return attribution.channel_path_attribution(_contacts(spark, src_dir), _t(spark, src_dir).clean_payments)


def recovery_by_status_at_payment(spark: SparkSession, src_dir: str) -> DataFrame:
    """Monthly recovery by the account's status when it paid; needs the status-history load."""
    t = _t(spark, src_dir)
    return attribution.recovery_by_status_at_payment(t.clean_payments, t.staged("raw_account_status_history"))


# ------------------------------------------------------------------ how sure, and what next
def recovery_change_intervals(spark: SparkSession, src_dir: str, base_month=claim.BASE_MONTH, compare_month=claim.COMPARE_MONTH,
                              claimed_change: float = outlook.CLAIMED) -> DataFrame:
    """Whether the change between two months, and the claimed one, lie beyond chance variation between accounts."""
    t = _t(spark, src_dir)
    return outlook.recovery_change_intervals(monthly_recovery_kpis(spark, src_dir), t.clean_daily_targeting, t.golden_account_month,
                                             base_month, compare_month, claimed_change)


def month_end_forecast(spark: SparkSession, src_dir: str, partial_month="2026-08-01", days_seen: int = 8) -> DataFrame:
    """The running month's full recovery, estimated from how other months filled up."""
    return outlook.month_end_forecast(_t(spark, src_dir).clean_payments, partial_month, days_seen)


def recovery_vintages(spark: SparkSession, src_dir: str) -> DataFrame:
    """Each month's recovery as it was known at every month end, so that a claim can be checked against the data of its day."""
    return vintages.recovery_vintages(read_raw(spark, src_dir, "raw_payments"), _t(spark, src_dir).clean_accounts)


def executive_dashboard(spark: SparkSession, src_dir: str, base_month=claim.BASE_MONTH, compare_month=claim.COMPARE_MONTH) -> DataFrame:
    """Every figure of the one-page leadership dashboard."""
    return outlook.executive_dashboard(monthly_recovery_kpis(spark, src_dir), same_account_cohort(spark, src_dir, base_month, compare_month),
                                       investment_scenarios(spark, src_dir), base_month, compare_month)


# ------------------------------------------------------------------ models
def payer_propensity_model(spark: SparkSession, src_dir: str) -> DataFrame:
    """Chance that each targeted account pays next month, from the account-month panel."""
    return models.payer_propensity_model(counterfactual_panel(spark, src_dir))


def targeting_effect_estimate(spark: SparkSession, src_dir: str) -> DataFrame:
    """Difference-in-differences estimate of the recovery effect of new targeting, per month and pooled."""
    return models.targeting_effect_estimate(counterfactual_panel(spark, src_dir))


def _scored_accounts(spark: SparkSession, src_dir: str, compare_month) -> DataFrame:
    return matching.scored_accounts(panel.panel_by_account_row(_t(spark, src_dir).golden_account_month), compare_month)


def matched_control_accounts(spark: SparkSession, src_dir: str, compare_month=claim.COMPARE_MONTH) -> DataFrame:
    """For every newly targeted account a similar one that was not. ``matched_comparison`` reports how alike both groups are."""
    return matching.match_controls(_scored_accounts(spark, src_dir, compare_month))


def matched_comparison(spark: SparkSession, src_dir: str, compare_month=claim.COMPARE_MONTH) -> DataFrame:
    """Balance of each characteristic before and after matching, and what matched accounts paid with and without new targeting."""
    accounts = _scored_accounts(spark, src_dir, compare_month)
    return matching.matching_balance(accounts, matching.match_controls(accounts))


# ------------------------------------------------------------------ optional loads
# SMS, field-visit, call-attempt, vendor and status-history loads are not part of
# every delivery. They are read from ``src_dir`` like the others, or passed in as a
# DataFrame in the raw layout (``_row_id``, the text columns of ``RAW_COLUMNS``,
# ``_ingested_at``), and cleaned against the masters of ``src_dir``.
def _staged(spark: SparkSession, src_dir: str, table: str, raw: DataFrame | None) -> DataFrame:
    return _t(spark, src_dir).staged(table) if raw is None else stage_table(raw, table)


def clean_sms_events(spark: SparkSession, src_dir: str, raw_sms: DataFrame | None = None) -> DataFrame:
    """SMS events linked to the account master, in the account's IST calendar."""
    return events.clean_sms_events(_staged(spark, src_dir, "raw_sms_events", raw_sms), _t(spark, src_dir).clean_accounts)


def clean_field_visits(spark: SparkSession, src_dir: str, raw_visits: DataFrame | None = None) -> DataFrame:
    """Field visits linked to the account master with parsed coordinates."""
    return events.clean_field_visits(_staged(spark, src_dir, "raw_field_visits", raw_visits), _t(spark, src_dir).clean_accounts)


def clean_call_attempts(spark: SparkSession, src_dir: str, raw_attempts: DataFrame | None = None) -> DataFrame:
    """Call attempts linked to accounts, flagged when their call is a clean call of the same account."""
    t = _t(spark, src_dir)
    return events.clean_call_attempts(_staged(spark, src_dir, "raw_call_attempts", raw_attempts), t.clean_accounts,
                                      t.clean_calls)


def clean_vendors(spark: SparkSession, src_dir: str, raw_vendors: DataFrame | None = None) -> DataFrame:
    """Telephony vendors, trimmed and typed."""
    return masters.clean_vendors(_staged(spark, src_dir, "raw_vendor_telephony", raw_vendors))


def clean_account_status_history(spark: SparkSession, src_dir: str, raw_history: DataFrame | None = None) -> DataFrame:
    """Account status changes linked to the account master, flagged when recorded before the change."""
    return events.clean_account_status_history(_staged(spark, src_dir, "raw_account_status_history", raw_history),
                                               _t(spark, src_dir).clean_accounts)


def account_status_history_checks(spark: SparkSession, src_dir: str, raw_history: DataFrame | None = None) -> DataFrame:
    """One row: status-history rows checked and the count and share recorded before their change."""
    return quality.status_history_anomalies(clean_account_status_history(spark, src_dir, raw_history))
