WITH other_events AS (
  SELECT account_id, event_at, 'SMS' AS channel FROM raw_sms_events
  WHERE upper(trim(event_type, ' ')) IN ('DELIVERED', 'CLICKED')
  UNION ALL
  SELECT account_id, event_at, 'FIELD' FROM raw_field_visits WHERE upper(trim(outcome, ' ')) IN ('CONTACTED', 'PTP', 'PAID')
), contacts AS (
  SELECT account_id, interaction_date, channel FROM interaction_account_days
  UNION
  SELECT a.account_id, CAST(try_strptime(trim(e.event_at, ' '), '%Y-%m-%d %H:%M:%S') + to_minutes(
    CASE upper(a.timezone) WHEN 'UTC' THEN 330 WHEN 'ASIA/KOLKATA' THEN 0 WHEN 'ASIA/DUBAI' THEN 90 END) AS DATE), e.channel
  FROM other_events e JOIN clean_accounts a ON a.account_id = trim(e.account_id, ' ')
  WHERE regexp_full_match(trim(e.event_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), paid AS (
  SELECT row_number() OVER () AS n, account_id, event_date_ist, month_start, COALESCE(amount, 0) AS amount
  FROM clean_payments WHERE upper(payment_status) = 'SUCCESS' AND event_date_ist IS NOT NULL
), near AS (
  SELECT p.n, c.channel, c.interaction_date = max(c.interaction_date) OVER (PARTITION BY p.n) AS latest
  FROM paid p JOIN contacts c ON c.account_id = p.account_id
    AND c.interaction_date BETWEEN p.event_date_ist - 7 AND p.event_date_ist
), parts AS (
  SELECT n, channel, 1.0::DOUBLE / count(*) OVER (PARTITION BY n) AS part FROM near WHERE latest
), credited AS (
  SELECT month_start, COALESCE(channel, 'NONE') AS channel, sum(COALESCE(part, 1)) AS credited_payments,
    sum(CAST(amount AS DOUBLE) * COALESCE(part, 1)) AS credited_recovery
  FROM paid LEFT JOIN parts USING (n) GROUP BY ALL
)
SELECT *, credited_recovery / NULLIF(sum(credited_recovery) OVER (PARTITION BY month_start), 0) AS recovery_share FROM credited
