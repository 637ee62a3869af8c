WITH history AS (
  SELECT _row_id, trim(account_id, ' ') AS account_id, upper(NULLIF(trim(status, ' '), '')) AS status,
    CASE WHEN regexp_full_match(trim(event_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime(trim(event_at, ' '), '%Y-%m-%d %H:%M:%S') END AS event_at
  FROM raw_account_status_history
), paid AS (
  SELECT row_number() OVER () AS n, * FROM clean_payments WHERE upper(payment_status) = 'SUCCESS'
), found AS (
  SELECT p.n, arg_max(h.status, (h.event_at, h._row_id)) AS status
  FROM paid p JOIN history h ON h.account_id = p.account_id AND h.event_at <= p.event_at_raw
  WHERE h.status IS NOT NULL GROUP BY p.n
)
SELECT month_start, COALESCE(f.status, 'NO_HISTORY') AS account_status, count(*) AS payments,
  count(DISTINCT account_id) AS paying_accounts, COALESCE(sum(amount), 0) AS recovery
FROM paid LEFT JOIN found f USING (n) GROUP BY ALL
