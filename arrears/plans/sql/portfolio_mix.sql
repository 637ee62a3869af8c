SELECT month_start, dpd_bucket, risk_segment, loan_type, count(*) AS targeted_accounts, sum(successful_recovery) AS recovery,
  CAST(sum(successful_recovery) AS DOUBLE) / count(*) AS recovery_per_targeted_account, avg(payer_flag) AS payer_rate,
  avg(CAST(outstanding_amount AS DOUBLE)) AS avg_outstanding_amount
FROM golden_account_month WHERE month_start IN (DATE '2026-06-01', DATE '2026-07-01') AND targeted_flag = 1
GROUP BY month_start, dpd_bucket, risk_segment, loan_type
