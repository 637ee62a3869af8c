WITH loads AS (
  SELECT CAST(date_trunc('month', _ingested_at) + INTERVAL 1 MONTH AS DATE) AS report_date, _row_id FROM raw_payments WHERE _ingested_at IS NOT NULL
), dates AS (
  SELECT DISTINCT report_date FROM loads
), seen AS (
  SELECT d.report_date AS as_of, p.* FROM dates d JOIN loads l ON l.report_date <= d.report_date JOIN stg_payments p USING (_row_id)
  WHERE p.payment_id IS NOT NULL
), agreed AS (
  SELECT as_of, payment_id FROM seen GROUP BY ALL
  HAVING count(DISTINCT (lower(account_id), event_at, amount, lower(payment_status), lower(payment_method), lower(provider_id))) = 1
), kept AS (
  SELECT s.* FROM seen s JOIN agreed USING (as_of, payment_id)
  QUALIFY row_number() OVER (PARTITION BY as_of, payment_id ORDER BY payment_reference IS NOT NULL DESC, _row_id DESC) = 1
), zoned AS (
  SELECT k.*, CAST(date_trunc('month', k.event_at + to_minutes(CASE lower(a.timezone) WHEN 'utc' THEN 330 WHEN 'asia/kolkata' THEN 0 WHEN 'asia/dubai' THEN 90 END)) AS DATE) AS month_start
  FROM kept k JOIN stg_accounts a ON a.account_id = k.account_id WHERE upper(k.payment_status) = 'SUCCESS'
), months AS (
  SELECT as_of AS report_date, month_start, count(*) AS payments, count(DISTINCT account_id) AS payers, COALESCE(sum(amount), 0) AS recovery
  FROM zoned WHERE month_start IS NOT NULL GROUP BY ALL
)
SELECT m.report_date, m.month_start, m.payments, m.payers, CAST(m.recovery AS DECIMAL(38,2)) AS recovery, CAST(m.recovery - COALESCE(b.recovery, 0) AS DECIMAL(38,2)) AS revision
FROM months m LEFT JOIN months b ON b.month_start = m.month_start
  AND b.report_date = (SELECT max(d.report_date) FROM dates d WHERE d.report_date < m.report_date)
