SELECT month, count(DISTINCT call_id) AS calls, count(*) FILTER (WHERE call_status = 'ANSWERED') AS answered,
  100.0 * count(*) FILTER (WHERE call_status = 'ANSWERED') / NULLIF(count(DISTINCT call_id), 0) AS contact_rate_pct
FROM (SELECT DISTINCT call_id, account_id, borrower_id, event_at, agent_id, campaign_id, direction, vendor_id, call_status, duration_sec, timezone,
        CAST(date_trunc('month', event_at) AS DATE) AS month FROM stg_calls)
WHERE month IS NOT NULL GROUP BY month
