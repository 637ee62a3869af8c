SELECT 'call_dispositions' AS dataset, count(*) AS rows_checked, sum(call_link_valid_flag) AS valid_links,
  count(*) - sum(call_link_valid_flag) AS invalid_links, CAST(sum(call_link_valid_flag) AS DOUBLE) / NULLIF(count(*), 0) AS valid_link_rate,
  CASE WHEN CAST(sum(call_link_valid_flag) AS DOUBLE) / NULLIF(count(*), 0) >= 0.95 THEN 'USABLE' ELSE 'UNRELIABLE_FOR_ATTRIBUTION' END AS decision
FROM clean_call_dispositions
