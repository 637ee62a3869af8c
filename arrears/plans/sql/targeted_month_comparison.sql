SELECT metric, base_value, compare_value, 100.0 * (compare_value / NULLIF(base_value, 0) - 1) AS change_pct FROM (
SELECT 'targeted_accounts' AS metric, (SELECT CAST(targeted_accounts AS DOUBLE) FROM targeted_monthly_kpis WHERE month = DATE '2026-06-01') AS base_value,
  (SELECT CAST(targeted_accounts AS DOUBLE) FROM targeted_monthly_kpis WHERE month = DATE '2026-07-01') AS compare_value
UNION ALL
SELECT 'total_recovery' AS metric, (SELECT CAST(total_recovery AS DOUBLE) FROM targeted_monthly_kpis WHERE month = DATE '2026-06-01') AS base_value,
  (SELECT CAST(total_recovery AS DOUBLE) FROM targeted_monthly_kpis WHERE month = DATE '2026-07-01') AS compare_value
UNION ALL
SELECT 'recovery_per_target' AS metric, (SELECT CAST(recovery_per_target AS DOUBLE) FROM targeted_monthly_kpis WHERE month = DATE '2026-06-01') AS base_value,
  (SELECT CAST(recovery_per_target AS DOUBLE) FROM targeted_monthly_kpis WHERE month = DATE '2026-07-01') AS compare_value
UNION ALL
SELECT 'payer_conversion_pct' AS metric, (SELECT CAST(payer_conversion_pct AS DOUBLE) FROM targeted_monthly_kpis WHERE month = DATE '2026-06-01') AS base_value,
  (SELECT CAST(payer_conversion_pct AS DOUBLE) FROM targeted_monthly_kpis WHERE month = DATE '2026-07-01') AS compare_value
UNION ALL
SELECT 'recovery_pct_of_outstanding' AS metric, (SELECT CAST(recovery_pct_of_outstanding AS DOUBLE) FROM targeted_monthly_kpis WHERE month = DATE '2026-06-01') AS base_value,
  (SELECT CAST(recovery_pct_of_outstanding AS DOUBLE) FROM targeted_monthly_kpis WHERE month = DATE '2026-07-01') AS compare_value
)
