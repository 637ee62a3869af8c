WITH t AS (
  SELECT DISTINCT month_start, campaign_id, campaign_name, strategy_version, campaign_channel, account_id, campaign_window_valid_flag
  FROM clean_targeting
)
SELECT t.month_start, t.campaign_id, t.campaign_name, t.strategy_version, t.campaign_channel, count(*) AS targeted_accounts,
  sum(CASE WHEN t.campaign_window_valid_flag = 0 THEN 1 ELSE 0 END) AS accounts_from_out_of_window_target_rows,
  sum(g.successful_recovery) AS nonexclusive_account_month_recovery, avg(g.payer_flag) AS payer_rate,
  CAST(sum(g.successful_recovery) AS DOUBLE) / count(*) AS recovery_per_targeted_account,
  'CORRELATION / NON-EXCLUSIVE CAMPAIGN ASSOCIATION' AS evidence_level
FROM t JOIN golden_account_month g ON g.account_id = t.account_id AND g.month_start = t.month_start
GROUP BY 1, 2, 3, 4, 5
