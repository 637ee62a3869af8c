SELECT metric, base_value, compare_value, compare_value / NULLIF(base_value, 0) - 1 AS relative_change FROM (
SELECT 'clean_successful_recovery' AS metric, (SELECT CAST(clean_successful_recovery AS DOUBLE) FROM monthly_recovery_kpis WHERE month_start = DATE '2026-06-01') AS base_value,
  (SELECT CAST(clean_successful_recovery AS DOUBLE) FROM monthly_recovery_kpis WHERE month_start = DATE '2026-07-01') AS compare_value
UNION ALL
SELECT 'recovery_from_targeted_accounts' AS metric, (SELECT CAST(recovery_from_targeted_accounts AS DOUBLE) FROM monthly_recovery_kpis WHERE month_start = DATE '2026-06-01') AS base_value,
  (SELECT CAST(recovery_from_targeted_accounts AS DOUBLE) FROM monthly_recovery_kpis WHERE month_start = DATE '2026-07-01') AS compare_value
UNION ALL
SELECT 'recovery_per_targeted_account' AS metric, (SELECT CAST(recovery_per_targeted_account AS DOUBLE) FROM monthly_recovery_kpis WHERE month_start = DATE '2026-06-01') AS base_value,
  (SELECT CAST(recovery_per_targeted_account AS DOUBLE) FROM monthly_recovery_kpis WHERE month_start = DATE '2026-07-01') AS compare_value
UNION ALL
SELECT 'targeted_account_payer_conversion' AS metric, (SELECT CAST(targeted_account_payer_conversion AS DOUBLE) FROM monthly_recovery_kpis WHERE month_start = DATE '2026-06-01') AS base_value,
  (SELECT CAST(targeted_account_payer_conversion AS DOUBLE) FROM monthly_recovery_kpis WHERE month_start = DATE '2026-07-01') AS compare_value
UNION ALL
SELECT 'targeted_balance_recovery_proxy' AS metric, (SELECT CAST(targeted_balance_recovery_proxy AS DOUBLE) FROM monthly_recovery_kpis WHERE month_start = DATE '2026-06-01') AS base_value,
  (SELECT CAST(targeted_balance_recovery_proxy AS DOUBLE) FROM monthly_recovery_kpis WHERE month_start = DATE '2026-07-01') AS compare_value
UNION ALL
SELECT 'contact_rate' AS metric, (SELECT CAST(contact_rate AS DOUBLE) FROM monthly_recovery_kpis WHERE month_start = DATE '2026-06-01') AS base_value,
  (SELECT CAST(contact_rate AS DOUBLE) FROM monthly_recovery_kpis WHERE month_start = DATE '2026-07-01') AS compare_value
)
