WITH seg AS (
  SELECT month_start, dpd_bucket, risk_segment, loan_type, count(*) AS n, sum(successful_recovery) AS rec
  FROM golden_account_month WHERE month_start IN (DATE '2026-06-01', DATE '2026-07-01') AND targeted_flag = 1
  GROUP BY 1, 2, 3, 4
), expected AS (
  SELECT sum(c.n * (CAST(b.rec AS DOUBLE) / b.n)) AS e
  FROM seg c JOIN seg b ON b.month_start = DATE '2026-06-01' AND c.month_start = DATE '2026-07-01'
    AND b.dpd_bucket = c.dpd_bucket AND b.risk_segment = c.risk_segment AND b.loan_type = c.loan_type
), observed AS (
  SELECT sum(rec) FILTER (WHERE month_start = DATE '2026-06-01') AS ob, sum(rec) FILTER (WHERE month_start = DATE '2026-07-01') AS oc
  FROM seg
)
SELECT ob AS observed_base_recovery, e AS expected_compare_recovery, oc AS observed_compare_recovery,
  e - CAST(ob AS DOUBLE) AS estimated_mix_effect, CAST(oc AS DOUBLE) - e AS estimated_within_segment_effect,
  'DESCRIPTIVE: static DPD/outstanding fields limit historical causal interpretation' AS caveat
FROM observed, expected
