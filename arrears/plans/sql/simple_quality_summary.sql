SELECT 'duplicate_payment_ids' AS "check", CAST((SELECT count(*) FROM stg_payments) - (SELECT count(*) FROM (SELECT DISTINCT payment_id FROM stg_payments)) AS DOUBLE) AS value
UNION ALL SELECT 'agent_rows', CAST(count(*) AS DOUBLE) FROM stg_agents
UNION ALL SELECT 'agent_ids', CAST(count(DISTINCT agent_id) AS DOUBLE) FROM stg_agents
UNION ALL SELECT 'borrower_rows', CAST(count(*) AS DOUBLE) FROM stg_borrowers
UNION ALL SELECT 'borrower_ids', CAST(count(DISTINCT borrower_id) AS DOUBLE) FROM stg_borrowers
UNION ALL SELECT 'payment_mismatch_pct', 100.0 * avg(CASE WHEN p.borrower_id = a.borrower_id THEN 0 ELSE 1 END)
  FROM stg_payments p LEFT JOIN first_accounts a ON a.account_id = p.account_id
UNION ALL SELECT 'call_mismatch_pct', 100.0 * avg(CASE WHEN c.borrower_id = a.borrower_id THEN 0 ELSE 1 END)
  FROM stg_calls c LEFT JOIN first_accounts a ON a.account_id = c.account_id
