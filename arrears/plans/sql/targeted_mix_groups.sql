WITH b AS (SELECT * FROM targeted_account_month WHERE month = DATE '2026-06-01'),
c AS (SELECT * FROM targeted_account_month WHERE month = DATE '2026-07-01'),
g AS (
  SELECT 'base_only' AS "group", * FROM b WHERE account_id NOT IN (SELECT account_id FROM c)
  UNION ALL SELECT 'both', * FROM b WHERE account_id IN (SELECT account_id FROM c)
  UNION ALL SELECT 'new_compare', * FROM c WHERE account_id NOT IN (SELECT account_id FROM b)
)
SELECT l."group", count(DISTINCT g.account_id) AS accounts,
  CAST(sum(g.recovered_amount) AS DOUBLE) / NULLIF(count(DISTINCT g.account_id), 0) AS recovery_per_account,
  100.0 * avg(CASE WHEN g.made_payment THEN 1 ELSE 0 END) AS payer_conversion_pct
FROM (VALUES ('base_only'), ('both'), ('new_compare')) l("group") LEFT JOIN g ON g."group" = l."group"
GROUP BY l."group"
