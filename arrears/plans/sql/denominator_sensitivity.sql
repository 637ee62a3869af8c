WITH sets AS (
  SELECT DISTINCT 'ALL_TARGETED' AS denominator, month_start, account_id FROM clean_targeting
  WHERE month_start IN (DATE '2026-06-01', DATE '2026-07-01')
  UNION ALL
  SELECT DISTINCT 'CONTACTED_ONLY', month_start, account_id FROM clean_targeting
  WHERE month_start IN (DATE '2026-06-01', DATE '2026-07-01') AND upper(targeting_status) = 'CONTACTED'
  UNION ALL
  SELECT DISTINCT 'NON_SKIPPED_NON_EXPIRED', month_start, account_id FROM clean_targeting
  WHERE month_start IN (DATE '2026-06-01', DATE '2026-07-01') AND upper(targeting_status) IN ('QUEUED', 'CONTACTED')
), members AS (
  SELECT s.denominator, s.month_start, s.account_id, sum(coalesce(g.payer_flag, 0)) AS payers,
    sum(coalesce(g.successful_recovery, 0)) AS rec
  FROM sets s LEFT JOIN golden_account_month g ON g.account_id = s.account_id AND g.month_start = s.month_start
  GROUP BY 1, 2, 3
)
SELECT denominator, month_start, count(*) AS denominator_accounts, sum(payers) AS paying_accounts, sum(rec) AS recovery,
  CAST(sum(payers) AS DOUBLE) / count(*) AS payer_conversion, CAST(sum(rec) AS DOUBLE) / count(*) AS recovery_per_account
FROM members GROUP BY 1, 2
