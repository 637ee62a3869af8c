WITH v AS (
  SELECT *, CASE WHEN dpd > -1 AND dpd <= 0 THEN '0' WHEN dpd > 0 AND dpd <= 30 THEN '1-30' WHEN dpd > 30 AND dpd <= 60 THEN '31-60'
                 WHEN dpd > 60 AND dpd <= 90 THEN '61-90' WHEN dpd > 90 THEN '90+' END AS dpd_band
  FROM targeted_account_month WHERE month < DATE '2026-08-01'
)
SELECT l.dpd_band, count(v.account_id) AS targets, CAST(coalesce(sum(v.recovered_amount), 0) AS DECIMAL(38,2)) AS recovery,
  count(*) FILTER (WHERE v.made_payment) AS payers,
  CAST(sum(v.recovered_amount) AS DOUBLE) / NULLIF(count(v.account_id), 0) AS recovery_per_target,
  100.0 * count(*) FILTER (WHERE v.made_payment) / NULLIF(count(v.account_id), 0) AS payer_conversion_pct
FROM (VALUES ('0', 0), ('1-30', 1), ('31-60', 2), ('61-90', 3), ('90+', 4)) l(dpd_band, ord)
LEFT JOIN v ON v.dpd_band = l.dpd_band GROUP BY l.dpd_band, l.ord ORDER BY l.ord
