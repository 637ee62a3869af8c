SELECT 'payments_nonnegative_amount' AS test_name,
  CASE WHEN sum(CASE WHEN amount < 0 THEN 1 ELSE 0 END) = 0 THEN 'PASS' ELSE 'FAIL' END AS result,
  count(*) AS rows_checked, sum(CASE WHEN amount < 0 THEN 1 ELSE 0 END) AS violations FROM clean_payments
