SELECT count(*) AS target_rows,
  sum(CASE WHEN campaign_window_valid_flag = 1 THEN 1 ELSE 0 END) AS in_campaign_window,
  sum(CASE WHEN campaign_window_valid_flag = 0 THEN 1 ELSE 0 END) AS outside_campaign_window,
  CAST(sum(CASE WHEN campaign_window_valid_flag = 0 THEN 1 ELSE 0 END) AS DOUBLE) / NULLIF(count(*), 0) AS outside_campaign_window_rate,
  sum(CASE WHEN static_target_rule_match_flag = 1 THEN 1 ELSE 0 END) AS static_rule_matches,
  sum(CASE WHEN static_target_rule_match_flag = 0 THEN 1 ELSE 0 END) AS static_rule_mismatches,
  sum(CASE WHEN static_target_rule_match_flag IS NULL THEN 1 ELSE 0 END) AS static_rule_not_testable,
  CAST(sum(CASE WHEN static_target_rule_match_flag = 1 THEN 1 ELSE 0 END) AS DOUBLE)
    / NULLIF(sum(CASE WHEN static_target_rule_match_flag IS NOT NULL THEN 1 ELSE 0 END), 0) AS static_rule_match_rate_when_testable
FROM clean_targeting
