WITH months AS (
  SELECT month_start, COALESCE(sum(amount) FILTER (day(event_date_ist) <= 8), 0) AS recovery_to_day, COALESCE(sum(amount), 0) AS total
  FROM clean_payments WHERE upper(payment_status) = 'SUCCESS' AND month_start <= DATE '2026-08-01' GROUP BY month_start
), shares AS (
  SELECT *, CASE WHEN month_start < DATE '2026-08-01' THEN total END AS actual_recovery FROM months
), expected AS (
  SELECT m.*, (SELECT avg(CAST(o.recovery_to_day AS DOUBLE) / NULLIF(CAST(o.actual_recovery AS DOUBLE), 0)) FROM shares o
    WHERE o.month_start <> m.month_start) AS expected_share
  FROM shares m
)
SELECT month_start, recovery_to_day, expected_share, CAST(recovery_to_day AS DOUBLE) / NULLIF(expected_share, 0) AS estimated_recovery,
  actual_recovery, CAST(recovery_to_day AS DOUBLE) / NULLIF(expected_share, 0) / NULLIF(CAST(actual_recovery AS DOUBLE), 0) - 1 AS relative_error
FROM expected
