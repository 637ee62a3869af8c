SELECT month_start, hour(event_at_ist) AS hour_ist, count(*) AS calls,
  sum(CASE WHEN upper(direction) = 'OUTBOUND' THEN 1 ELSE 0 END) AS outbound_calls,
  sum(CASE WHEN upper(direction) = 'OUTBOUND' AND upper(call_status) = 'ANSWERED' THEN 1 ELSE 0 END) AS answered_outbound_calls,
  CAST(sum(CASE WHEN upper(direction) = 'OUTBOUND' AND upper(call_status) = 'ANSWERED' THEN 1 ELSE 0 END) AS DOUBLE)
    / NULLIF(sum(CASE WHEN upper(direction) = 'OUTBOUND' THEN 1 ELSE 0 END), 0) AS contact_rate FROM clean_calls WHERE event_at_ist IS NOT NULL GROUP BY 1, 2
