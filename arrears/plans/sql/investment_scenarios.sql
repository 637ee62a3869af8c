WITH b AS (
  SELECT count(*) AS complete_month_count, sum(clean_successful_recovery) AS observed_recovery,
    CASE WHEN count(*) > 0 THEN CAST(sum(clean_successful_recovery) AS DOUBLE) / count(*) * 12 END AS annualized_recovery
  FROM monthly_recovery_kpis WHERE is_complete_month = 1
), s(scenario, lift, key_assumption, confidence, ord) AS (
  VALUES ('Downside', 0.03, 'Lift at the low end of what a same-account cohort supports', 'LOW', 0),
         ('Base', 0.05, 'Lift between the cohort change and the targeted-population change', 'MEDIUM', 1),
         ('Upside', 0.07, 'Lift close to the headline change, which mixes portfolio effects', 'LOW', 2)
)
SELECT scenario, complete_month_count, observed_recovery, annualized_recovery, CAST(100000000 AS DECIMAL(18,2)) AS investment_rupees,
  CAST(lift AS DOUBLE) AS assumed_incremental_lift, annualized_recovery * lift AS annual_incremental_recovery,
  (annualized_recovery * lift - 100000000.0) / 100000000.0 AS first_year_gross_recovery_roi,
  100000000.0 / NULLIF(annualized_recovery * lift / 12.0, 0) AS gross_break_even_months, key_assumption, confidence
FROM b CROSS JOIN s ORDER BY ord
