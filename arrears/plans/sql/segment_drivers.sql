SELECT month_start, dpd_bucket, risk_segment, loan_type, count(*) AS targeted_accounts, sum(successful_recovery) AS recovery,
  CAST(sum(successful_recovery) AS DOUBLE) / count(*) AS recovery_per_targeted_account, avg(payer_flag) AS payer_rate,
  avg(CAST(outstanding_amount AS DOUBLE)) AS avg_outstanding, 'CORRELATION / MIX' AS evidence_level
FROM golden_account_month WHERE is_complete_month = 1 AND targeted_flag = 1
GROUP BY month_start, dpd_bucket, risk_segment, loan_type
