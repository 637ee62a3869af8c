WITH m AS (
  SELECT month, sum(amount) AS recovery,
    CASE WHEN month = DATE '2026-08-01' THEN 8 ELSE day(last_day(month)) END AS days_in_period
  FROM simple_payments WHERE recovered AND month IS NOT NULL GROUP BY month
)
SELECT month, recovery, 100.0 * (CAST(recovery AS DOUBLE) / NULLIF(CAST(lag(recovery) OVER (ORDER BY month) AS DOUBLE), 0) - 1) AS mom_change_pct,
  days_in_period, CAST(recovery AS DOUBLE) / days_in_period AS recovery_per_day,
  100.0 * ((CAST(recovery AS DOUBLE) / days_in_period) / NULLIF(lag(CAST(recovery AS DOUBLE) / days_in_period) OVER (ORDER BY month), 0) - 1) AS daily_mom_change_pct
FROM m
