SELECT risk_segment, count(*) AS targeted_accounts, sum(recovered_amount) AS recovery,
  count(*) FILTER (WHERE made_payment) AS payers, CAST(sum(recovered_amount) AS DOUBLE) / count(*) AS recovery_per_target,
  100.0 * count(*) FILTER (WHERE made_payment) / count(*) AS payer_conversion_pct
FROM targeted_account_month WHERE month < DATE '2026-08-01' AND risk_segment IS NOT NULL
GROUP BY risk_segment ORDER BY recovery_per_target DESC
