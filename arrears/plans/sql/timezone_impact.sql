SELECT 'calls' AS dataset, count(*) AS rows_checked,
  count(*) FILTER (WHERE CAST(event_at_raw AS DATE) <> CAST(event_at_ist AS DATE)) AS calendar_date_changed,
  count(*) FILTER (WHERE strftime(event_at_raw, '%Y-%m') <> strftime(event_at_ist, '%Y-%m')) AS calendar_month_changed,
  CAST(count(*) FILTER (WHERE CAST(event_at_raw AS DATE) <> CAST(event_at_ist AS DATE)) AS DOUBLE) / NULLIF(count(*), 0) AS date_change_rate,
  CAST(count(*) FILTER (WHERE strftime(event_at_raw, '%Y-%m') <> strftime(event_at_ist, '%Y-%m')) AS DOUBLE) / NULLIF(count(*), 0) AS month_change_rate
FROM clean_calls WHERE event_at_raw IS NOT NULL AND event_at_ist IS NOT NULL
UNION ALL
SELECT 'payments' AS dataset, count(*) AS rows_checked,
  count(*) FILTER (WHERE CAST(event_at_raw AS DATE) <> CAST(event_at_ist AS DATE)) AS calendar_date_changed,
  count(*) FILTER (WHERE strftime(event_at_raw, '%Y-%m') <> strftime(event_at_ist, '%Y-%m')) AS calendar_month_changed,
  CAST(count(*) FILTER (WHERE CAST(event_at_raw AS DATE) <> CAST(event_at_ist AS DATE)) AS DOUBLE) / NULLIF(count(*), 0) AS date_change_rate,
  CAST(count(*) FILTER (WHERE strftime(event_at_raw, '%Y-%m') <> strftime(event_at_ist, '%Y-%m')) AS DOUBLE) / NULLIF(count(*), 0) AS month_change_rate
FROM clean_payments WHERE event_at_raw IS NOT NULL AND event_at_ist IS NOT NULL
