SELECT 'golden_account_month_row_count' AS "check", CAST(NULL AS DATE) AS month_start, CAST(NULL AS DATE) AS observed_through,
  (SELECT count(*) FROM clean_accounts) * (SELECT count(DISTINCT month_start) FROM golden_account_month) AS expected_rows,
  (SELECT count(*) FROM golden_account_month) AS actual_rows,
  CASE WHEN (SELECT count(*) FROM clean_accounts) * (SELECT count(DISTINCT month_start) FROM golden_account_month)
            = (SELECT count(*) FROM golden_account_month) THEN 'PASS' ELSE 'FAIL' END AS result
UNION ALL
SELECT 'month_status', month_start, max(observed_through), NULL, NULL,
  CASE WHEN max(is_complete_month) = 1 THEN 'FULL_MONTH' ELSE 'MTD_INCOMPLETE' END
FROM golden_account_month GROUP BY month_start
