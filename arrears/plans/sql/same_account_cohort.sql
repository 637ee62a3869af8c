WITH targeted AS (
  SELECT account_id, bool_or(month_start = DATE '2026-06-01') AS in_base, bool_or(month_start = DATE '2026-07-01') AS in_compare
  FROM clean_targeting WHERE month_start IN (DATE '2026-06-01', DATE '2026-07-01') GROUP BY account_id
), outcome AS (
  SELECT account_id,
    sum(CASE WHEN month_start = DATE '2026-06-01' THEN successful_recovery ELSE 0 END) AS rb,
    sum(CASE WHEN month_start = DATE '2026-07-01' THEN successful_recovery ELSE 0 END) AS rc,
    max(CASE WHEN month_start = DATE '2026-06-01' THEN payer_flag ELSE 0 END) AS pb,
    max(CASE WHEN month_start = DATE '2026-07-01' THEN payer_flag ELSE 0 END) AS pc
  FROM golden_account_month WHERE month_start IN (DATE '2026-06-01', DATE '2026-07-01') GROUP BY account_id
)
SELECT cohort, count(*) AS accounts, sum(rb) AS base_recovery, sum(rc) AS compare_recovery,
  CAST(sum(rb) AS DOUBLE) / count(*) AS base_recovery_per_account, CAST(sum(rc) AS DOUBLE) / count(*) AS compare_recovery_per_account,
  (CAST(sum(rc) AS DOUBLE) / count(*)) / NULLIF(CAST(sum(rb) AS DOUBLE) / count(*), 0) - 1 AS recovery_per_account_change,
  avg(pb) AS base_payer_rate, avg(pc) AS compare_payer_rate
FROM (
  SELECT t.account_id, CASE WHEN in_base AND in_compare THEN 'TARGETED_BOTH_MONTHS' WHEN in_base THEN 'JUNE_ONLY' ELSE 'JULY_ONLY' END AS cohort,
    o.rb, o.rc, o.pb, o.pc
  FROM targeted t JOIN outcome o ON o.account_id = t.account_id
) GROUP BY cohort
