SELECT *, 'STRONG DESCRIPTIVE EVIDENCE FOR CONTACT RATE; NOT RECOVERY CAUSALITY' AS evidence_level FROM (
SELECT month_start, vendor_id, count(*) AS calls,
  sum(CASE WHEN upper(direction) = 'OUTBOUND' THEN 1 ELSE 0 END) AS outbound_calls,
  sum(CASE WHEN upper(direction) = 'OUTBOUND' AND upper(call_status) = 'ANSWERED' THEN 1 ELSE 0 END) AS answered_outbound_calls,
  CAST(sum(CASE WHEN upper(direction) = 'OUTBOUND' AND upper(call_status) = 'ANSWERED' THEN 1 ELSE 0 END) AS DOUBLE)
    / NULLIF(sum(CASE WHEN upper(direction) = 'OUTBOUND' THEN 1 ELSE 0 END), 0) AS contact_rate, avg(duration_sec) AS avg_duration_sec FROM clean_calls GROUP BY month_start, vendor_id
)
