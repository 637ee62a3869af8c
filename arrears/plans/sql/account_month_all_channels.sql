WITH other AS (
  SELECT 'sms' AS load, account_id, event_at, upper(trim(event_type, ' ')) AS kind, NULLIF(trim(message_id, ' '), '') AS message_id FROM raw_sms_events
  UNION ALL
  SELECT 'field', account_id, event_at, upper(trim(outcome, ' ')), NULL FROM raw_field_visits
), dated AS (
  SELECT o.load, o.kind, o.message_id, a.account_id, CAST(try_strptime(trim(o.event_at, ' '), '%Y-%m-%d %H:%M:%S') + to_minutes(
    CASE upper(a.timezone) WHEN 'UTC' THEN 330 WHEN 'ASIA/KOLKATA' THEN 0 WHEN 'ASIA/DUBAI' THEN 90 END) AS DATE) AS day
  FROM other o JOIN clean_accounts a ON a.account_id = trim(o.account_id, ' ')
  WHERE regexp_full_match(trim(o.event_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), counts AS (
  SELECT account_id, CAST(date_trunc('month', day) AS DATE) AS month_start,
    count(*) FILTER (load = 'sms') AS sms_events, count(DISTINCT message_id) AS sms_messages,
    count(*) FILTER (load = 'sms' AND kind = 'SENT') AS sms_sent, count(*) FILTER (load = 'sms' AND kind = 'DELIVERED') AS sms_delivered,
    count(*) FILTER (load = 'sms' AND kind = 'CLICKED') AS sms_clicked, count(*) FILTER (load = 'sms' AND kind = 'FAILED') AS sms_failed,
    count(*) FILTER (load = 'field') AS field_visits, count(*) FILTER (load = 'field' AND kind = 'CONTACTED') AS field_contacted,
    count(*) FILTER (load = 'field' AND kind = 'PTP') AS field_ptp, count(*) FILTER (load = 'field' AND kind = 'PAID') AS field_paid,
    count(*) FILTER (load = 'field' AND kind = 'WRONG_ADDRESS') AS field_wrong_address
  FROM dated WHERE day IS NOT NULL GROUP BY ALL
), months AS (
  SELECT month_start FROM observed_months UNION SELECT month_start FROM counts
), horizon AS (
  SELECT greatest((SELECT observed_through FROM data_horizon), (SELECT max(day) FROM dated)) AS observed_through
)
SELECT m.month_start, a.account_id, a.borrower_id, a.outstanding_amount, a.dpd_bucket, a.risk_segment, a.state,
  CASE WHEN last_day(m.month_start) <= h.observed_through THEN 1 ELSE 0 END AS is_complete_month, h.observed_through,
  COALESCE(g.targeted_flag, 0) AS targeted_flag, COALESCE(g.target_rows, 0) AS target_rows, g.max_priority,
  COALESCE(g.calls_total, 0) AS calls_total, COALESCE(g.answered_outbound_calls, 0) AS answered_outbound_calls,
  COALESCE(g.call_minutes, 0) AS call_minutes, COALESCE(g.whatsapp_events, 0) AS whatsapp_events,
  COALESCE(g.whatsapp_replied, 0) AS whatsapp_replied, COALESCE(c.sms_events, 0) AS sms_events, COALESCE(c.sms_messages, 0) AS sms_messages,
  COALESCE(c.sms_sent, 0) AS sms_sent, COALESCE(c.sms_delivered, 0) AS sms_delivered, COALESCE(c.sms_clicked, 0) AS sms_clicked,
  COALESCE(c.sms_failed, 0) AS sms_failed, COALESCE(c.field_visits, 0) AS field_visits, COALESCE(c.field_contacted, 0) AS field_contacted,
  COALESCE(c.field_ptp, 0) AS field_ptp, COALESCE(c.field_paid, 0) AS field_paid, COALESCE(c.field_wrong_address, 0) AS field_wrong_address,
  COALESCE(g.ptp_count, 0) AS ptp_count, COALESCE(g.promised_amount, 0) AS promised_amount,
  COALESCE(g.successful_payment_count, 0) AS successful_payment_count, COALESCE(g.successful_recovery, 0) AS successful_recovery,
  COALESCE(g.payer_flag, 0) AS payer_flag, COALESCE(g.complaint_count, 0) AS complaint_count
FROM months m CROSS JOIN dim_account a CROSS JOIN horizon h
LEFT JOIN golden_account_month g ON g.account_row_id = a._row_id AND g.month_start = m.month_start
LEFT JOIN counts c ON c.account_id = a.account_id AND c.month_start = m.month_start
