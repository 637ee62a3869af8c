SELECT month_start, strategy_version, count(*) AS target_rows,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY month_start) AS share_of_month_targets
FROM clean_targeting GROUP BY month_start, strategy_version
