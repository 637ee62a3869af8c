SELECT raw_success_rows, clean_success_rows, raw_success_recovery, clean_success_recovery,
  raw_success_recovery - clean_success_recovery AS duplicate_inflation_removed,
  CAST(raw_success_recovery - clean_success_recovery AS DOUBLE) / NULLIF(CAST(clean_success_recovery AS DOUBLE), 0) AS inflation_vs_clean
FROM (SELECT
  (SELECT count(*) FROM stg_payments WHERE upper(payment_status) = 'SUCCESS') AS raw_success_rows,
  (SELECT count(*) FROM clean_payments WHERE upper(payment_status) = 'SUCCESS') AS clean_success_rows,
  (SELECT sum(amount) FROM stg_payments WHERE upper(payment_status) = 'SUCCESS') AS raw_success_recovery,
  (SELECT sum(amount) FROM clean_payments WHERE upper(payment_status) = 'SUCCESS') AS clean_success_recovery)
