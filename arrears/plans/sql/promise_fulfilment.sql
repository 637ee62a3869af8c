WITH judged AS (
  SELECT p.ptp_id, p.account_id, p.agent_id, p.status, p.event_date_ist AS promise_date,
    CAST(p.promised_date AS DATE) AS due_date, p.promised_amount,
    COALESCE((SELECT sum(amount) FROM (
      SELECT DISTINCT payment_id, amount FROM clean_payments c
      WHERE c.account_id = p.account_id AND upper(c.payment_status) = 'SUCCESS'
        AND c.event_date_ist BETWEEN p.event_date_ist AND CAST(p.promised_date AS DATE))), 0) AS paid_amount,
    (SELECT max(event_date_ist) FROM clean_payments) AS latest
  FROM clean_promises_to_pay p
  WHERE p.event_date_ist IS NOT NULL AND p.promised_date IS NOT NULL
), named AS (
  SELECT *, CASE WHEN promised_amount IS NULL OR promised_amount <= 0 THEN NULL
    WHEN paid_amount >= promised_amount THEN 'FULL' WHEN due_date >= latest THEN 'NOT_DUE'
    WHEN paid_amount > 0 THEN 'PARTIAL' ELSE 'NONE' END AS outcome
  FROM judged
)
SELECT ptp_id, account_id, agent_id, status, promise_date, due_date, promised_amount, paid_amount, outcome,
  CASE WHEN outcome IS NULL OR outcome = 'NOT_DUE' THEN NULL
    WHEN upper(status) = 'KEPT' THEN CAST(outcome = 'FULL' AS INT)
    WHEN upper(status) = 'BROKEN' THEN CAST(outcome <> 'FULL' AS INT) END AS status_agrees_flag
FROM named
