SELECT 'targeting_account_fk' AS test_name, CASE WHEN sum(CASE WHEN a.account_id IS NULL THEN 1 ELSE 0 END) = 0 THEN 'PASS' ELSE 'FAIL' END AS result,
  count(*) AS rows_checked, sum(CASE WHEN a.account_id IS NULL THEN 1 ELSE 0 END) AS violations
FROM clean_targeting x LEFT JOIN clean_accounts a ON a.account_id = x.account_id
UNION ALL
SELECT 'payments_account_fk' AS test_name, CASE WHEN sum(CASE WHEN a.account_id IS NULL THEN 1 ELSE 0 END) = 0 THEN 'PASS' ELSE 'FAIL' END AS result,
  count(*) AS rows_checked, sum(CASE WHEN a.account_id IS NULL THEN 1 ELSE 0 END) AS violations
FROM clean_payments x LEFT JOIN clean_accounts a ON a.account_id = x.account_id
UNION ALL
SELECT 'calls_account_fk' AS test_name, CASE WHEN sum(CASE WHEN a.account_id IS NULL THEN 1 ELSE 0 END) = 0 THEN 'PASS' ELSE 'FAIL' END AS result,
  count(*) AS rows_checked, sum(CASE WHEN a.account_id IS NULL THEN 1 ELSE 0 END) AS violations
FROM clean_calls x LEFT JOIN clean_accounts a ON a.account_id = x.account_id
UNION ALL
SELECT 'targeting_account_fk_staged' AS test_name, CASE WHEN sum(CASE WHEN a.account_id IS NULL THEN 1 ELSE 0 END) = 0 THEN 'PASS' ELSE 'FAIL' END AS result,
  count(*) AS rows_checked, sum(CASE WHEN a.account_id IS NULL THEN 1 ELSE 0 END) AS violations
FROM stg_daily_targeting x LEFT JOIN clean_accounts a ON a.account_id = x.account_id
UNION ALL
SELECT 'payments_account_fk_staged' AS test_name, CASE WHEN sum(CASE WHEN a.account_id IS NULL THEN 1 ELSE 0 END) = 0 THEN 'PASS' ELSE 'FAIL' END AS result,
  count(*) AS rows_checked, sum(CASE WHEN a.account_id IS NULL THEN 1 ELSE 0 END) AS violations
FROM stg_payments x LEFT JOIN clean_accounts a ON a.account_id = x.account_id
UNION ALL
SELECT 'calls_account_fk_staged' AS test_name, CASE WHEN sum(CASE WHEN a.account_id IS NULL THEN 1 ELSE 0 END) = 0 THEN 'PASS' ELSE 'FAIL' END AS result,
  count(*) AS rows_checked, sum(CASE WHEN a.account_id IS NULL THEN 1 ELSE 0 END) AS violations
FROM stg_calls x LEFT JOIN clean_accounts a ON a.account_id = x.account_id
