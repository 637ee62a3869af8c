SELECT 'accounts_unique' AS test_name, CASE WHEN count(*) - count(DISTINCT account_id) = 0 THEN 'PASS' ELSE 'FAIL' END AS result, count(*) AS rows_checked, count(*) - count(DISTINCT account_id) AS violations FROM clean_accounts
UNION ALL
SELECT 'payments_unique' AS test_name, CASE WHEN count(*) - count(DISTINCT payment_id) = 0 THEN 'PASS' ELSE 'FAIL' END AS result, count(*) AS rows_checked, count(*) - count(DISTINCT payment_id) AS violations FROM clean_payments
UNION ALL
SELECT 'calls_unique' AS test_name, CASE WHEN count(*) - count(DISTINCT call_id) = 0 THEN 'PASS' ELSE 'FAIL' END AS result, count(*) AS rows_checked, count(*) - count(DISTINCT call_id) AS violations FROM clean_calls
UNION ALL
SELECT 'whatsapp_unique' AS test_name, CASE WHEN count(*) - count(DISTINCT whatsapp_event_id) = 0 THEN 'PASS' ELSE 'FAIL' END AS result, count(*) AS rows_checked, count(*) - count(DISTINCT whatsapp_event_id) AS violations FROM clean_whatsapp_events
