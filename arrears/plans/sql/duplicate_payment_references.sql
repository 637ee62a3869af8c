SELECT payment_reference, count(*) AS payment_ids, count(DISTINCT account_id) AS accounts, count(DISTINCT amount) AS amounts,
  count(DISTINCT upper(payment_status)) AS statuses, min(event_at_ist) AS first_seen_ist, max(event_at_ist) AS last_seen_ist
FROM clean_payments WHERE payment_reference IS NOT NULL GROUP BY payment_reference HAVING count(*) > 1
