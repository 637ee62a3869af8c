SELECT definition, base_recovery, compare_recovery,
  CAST(compare_recovery AS DOUBLE) / NULLIF(CAST(base_recovery AS DOUBLE), 0) - 1 AS change
FROM (
  SELECT 'raw_undeduped_source_timestamp' AS definition,
    sum(amount) FILTER (WHERE date_trunc('month', event_at) = DATE '2026-06-01') AS base_recovery,
    sum(amount) FILTER (WHERE date_trunc('month', event_at) = DATE '2026-07-01') AS compare_recovery
  FROM stg_payments WHERE upper(payment_status) = 'SUCCESS'
  UNION ALL
  SELECT 'deduped_source_timestamp',
    sum(amount) FILTER (WHERE date_trunc('month', event_at_raw) = DATE '2026-06-01'),
    sum(amount) FILTER (WHERE date_trunc('month', event_at_raw) = DATE '2026-07-01')
  FROM clean_payments WHERE upper(payment_status) = 'SUCCESS'
  UNION ALL
  SELECT 'canonical_IST',
    sum(amount) FILTER (WHERE month_start = DATE '2026-06-01'),
    sum(amount) FILTER (WHERE month_start = DATE '2026-07-01')
  FROM clean_payments WHERE upper(payment_status) = 'SUCCESS'
)
