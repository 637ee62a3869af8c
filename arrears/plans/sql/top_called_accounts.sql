WITH per AS (
  SELECT month_start, account_id, count(*) AS calls, sum(CASE WHEN upper(call_status) = 'ANSWERED' THEN 1 ELSE 0 END) AS answered_calls
  FROM clean_calls WHERE month_start IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month_start ORDER BY calls DESC, account_id ASC) AS INTEGER) AS rank FROM per
)
SELECT r.month_start, r.rank, r.account_id, r.calls, r.answered_calls,
  CAST(coalesce((SELECT sum(p.amount) FROM clean_payments p WHERE p.account_id = r.account_id AND p.month_start = r.month_start
                 AND upper(p.payment_status) = 'SUCCESS'), 0) AS DECIMAL(38,2)) AS recovery
FROM ranked r WHERE r.rank <= 100
