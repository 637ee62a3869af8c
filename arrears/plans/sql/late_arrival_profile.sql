SELECT 'raw_calls' AS table_name, CAST(date_trunc('month', ev) AS DATE) AS event_month, count(*) AS rows,
  count(*) FILTER (WHERE lag_days >= 5) AS late_rows, max(lag_days) AS max_lag_days,
  CAST(count(*) FILTER (WHERE lag_days >= 5) AS DOUBLE) / count(*) AS late_share
FROM (SELECT event_at AS ev, CAST(floor(epoch_us(_ingested_at - event_at) / 86400000000.0) AS BIGINT) AS lag_days
      FROM (SELECT _ingested_at, CASE WHEN regexp_full_match(trim(event_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(trim(event_at, ' '), '%Y-%m-%d %H:%M:%S') END AS event_at FROM raw_calls)
      WHERE event_at IS NOT NULL)
GROUP BY 1, 2
UNION ALL
SELECT 'raw_payments' AS table_name, CAST(date_trunc('month', ev) AS DATE) AS event_month, count(*) AS rows,
  count(*) FILTER (WHERE lag_days >= 5) AS late_rows, max(lag_days) AS max_lag_days,
  CAST(count(*) FILTER (WHERE lag_days >= 5) AS DOUBLE) / count(*) AS late_share
FROM (SELECT event_at AS ev, CAST(floor(epoch_us(_ingested_at - event_at) / 86400000000.0) AS BIGINT) AS lag_days
      FROM (SELECT _ingested_at, CASE WHEN regexp_full_match(trim(event_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(trim(event_at, ' '), '%Y-%m-%d %H:%M:%S') END AS event_at FROM raw_payments)
      WHERE event_at IS NOT NULL)
GROUP BY 1, 2
UNION ALL
SELECT 'raw_whatsapp_events' AS table_name, CAST(date_trunc('month', ev) AS DATE) AS event_month, count(*) AS rows,
  count(*) FILTER (WHERE lag_days >= 5) AS late_rows, max(lag_days) AS max_lag_days,
  CAST(count(*) FILTER (WHERE lag_days >= 5) AS DOUBLE) / count(*) AS late_share
FROM (SELECT event_at AS ev, CAST(floor(epoch_us(_ingested_at - event_at) / 86400000000.0) AS BIGINT) AS lag_days
      FROM (SELECT _ingested_at, CASE WHEN regexp_full_match(trim(event_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(trim(event_at, ' '), '%Y-%m-%d %H:%M:%S') END AS event_at FROM raw_whatsapp_events)
      WHERE event_at IS NOT NULL)
GROUP BY 1, 2
UNION ALL
SELECT 'raw_call_dispositions' AS table_name, CAST(date_trunc('month', ev) AS DATE) AS event_month, count(*) AS rows,
  count(*) FILTER (WHERE lag_days >= 5) AS late_rows, max(lag_days) AS max_lag_days,
  CAST(count(*) FILTER (WHERE lag_days >= 5) AS DOUBLE) / count(*) AS late_share
FROM (SELECT event_at AS ev, CAST(floor(epoch_us(_ingested_at - event_at) / 86400000000.0) AS BIGINT) AS lag_days
      FROM (SELECT _ingested_at, CASE WHEN regexp_full_match(trim(event_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(trim(event_at, ' '), '%Y-%m-%d %H:%M:%S') END AS event_at FROM raw_call_dispositions)
      WHERE event_at IS NOT NULL)
GROUP BY 1, 2
UNION ALL
SELECT 'raw_promises_to_pay' AS table_name, CAST(date_trunc('month', ev) AS DATE) AS event_month, count(*) AS rows,
  count(*) FILTER (WHERE lag_days >= 5) AS late_rows, max(lag_days) AS max_lag_days,
  CAST(count(*) FILTER (WHERE lag_days >= 5) AS DOUBLE) / count(*) AS late_share
FROM (SELECT event_at AS ev, CAST(floor(epoch_us(_ingested_at - event_at) / 86400000000.0) AS BIGINT) AS lag_days
      FROM (SELECT _ingested_at, CASE WHEN regexp_full_match(trim(event_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(trim(event_at, ' '), '%Y-%m-%d %H:%M:%S') END AS event_at FROM raw_promises_to_pay)
      WHERE event_at IS NOT NULL)
GROUP BY 1, 2
UNION ALL
SELECT 'raw_complaints' AS table_name, CAST(date_trunc('month', ev) AS DATE) AS event_month, count(*) AS rows,
  count(*) FILTER (WHERE lag_days >= 5) AS late_rows, max(lag_days) AS max_lag_days,
  CAST(count(*) FILTER (WHERE lag_days >= 5) AS DOUBLE) / count(*) AS late_share
FROM (SELECT event_at AS ev, CAST(floor(epoch_us(_ingested_at - event_at) / 86400000000.0) AS BIGINT) AS lag_days
      FROM (SELECT _ingested_at, CASE WHEN regexp_full_match(trim(event_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(trim(event_at, ' '), '%Y-%m-%d %H:%M:%S') END AS event_at FROM raw_complaints)
      WHERE event_at IS NOT NULL)
GROUP BY 1, 2
