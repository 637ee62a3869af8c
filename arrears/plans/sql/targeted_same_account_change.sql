WITH both_months AS (
  SELECT account_id FROM targeted_account_month WHERE month = DATE '2026-06-01'
  INTERSECT
  SELECT account_id FROM targeted_account_month WHERE month = DATE '2026-07-01'
), m AS (
  SELECT month, count(DISTINCT account_id) AS accounts, sum(recovered_amount) AS recovery,
    CAST(sum(recovered_amount) AS DOUBLE) / count(DISTINCT account_id) AS recovery_per_account
  FROM targeted_account_month WHERE month IN (DATE '2026-06-01', DATE '2026-07-01') AND account_id IN (SELECT account_id FROM both_months)
  GROUP BY month
)
SELECT month, accounts, recovery, recovery_per_account,
  CASE WHEN month = DATE '2026-07-01' THEN 100.0 * (recovery_per_account / NULLIF((SELECT recovery_per_account FROM m WHERE month = DATE '2026-06-01'), 0) - 1) END AS change_pct
FROM m
