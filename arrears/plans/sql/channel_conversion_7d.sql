SELECT CAST(date_trunc('month', interaction_date) AS DATE) AS month_start, channel,
  count(*) AS account_interaction_days, sum(converted) AS converted_account_interaction_days,
  CAST(sum(converted) AS DOUBLE) / count(*) AS conversion_7d, sum(recovery) AS nonexclusive_recovery_7d,
  'DESCRIPTIVE / NON-EXCLUSIVE' AS attribution_status
FROM (
  SELECT i.account_id, i.interaction_date, i.channel,
    CASE WHEN count(p.payment_id) > 0 THEN 1 ELSE 0 END AS converted, coalesce(sum(p.amount), 0) AS recovery
  FROM interaction_account_days i
  LEFT JOIN clean_payments p ON p.account_id = i.account_id AND upper(p.payment_status) = 'SUCCESS'
    AND p.event_date_ist BETWEEN i.interaction_date AND i.interaction_date + 7
  GROUP BY i.account_id, i.interaction_date, i.channel
) GROUP BY 1, 2
