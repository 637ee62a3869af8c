SELECT 'borrowers' AS dataset, (SELECT count(*) FROM raw_borrowers) AS raw_rows, (SELECT count(DISTINCT lower(borrower_id)) FROM stg_borrowers) AS distinct_business_ids, (SELECT count(*) FROM clean_borrowers) AS clean_rows, (SELECT count(*) FROM raw_borrowers) - (SELECT count(*) FROM clean_borrowers) AS rows_collapsed_or_resolved, 'Latest version per borrower id kept; profile conflicts flagged' AS treatment
UNION ALL
SELECT 'accounts' AS dataset, (SELECT count(*) FROM raw_accounts) AS raw_rows, (SELECT count(DISTINCT lower(account_id)) FROM stg_accounts) AS distinct_business_ids, (SELECT count(*) FROM clean_accounts) AS clean_rows, (SELECT count(*) FROM raw_accounts) - (SELECT count(*) FROM clean_accounts) AS rows_collapsed_or_resolved, 'Typed and bucketed; repeated account ids kept as delivered' AS treatment
UNION ALL
SELECT 'agents' AS dataset, (SELECT count(*) FROM raw_agents) AS raw_rows, (SELECT count(DISTINCT lower(agent_id)) FROM stg_agents) AS distinct_business_ids, (SELECT count(*) FROM clean_agents) AS clean_rows, (SELECT count(*) FROM raw_agents) - (SELECT count(*) FROM clean_agents) AS rows_collapsed_or_resolved, 'Latest version per agent id kept; profile conflicts flagged' AS treatment
UNION ALL
SELECT 'calls' AS dataset, (SELECT count(*) FROM raw_calls) AS raw_rows, (SELECT count(DISTINCT lower(call_id)) FROM stg_calls) AS distinct_business_ids, (SELECT count(*) FROM clean_calls) AS clean_rows, (SELECT count(*) FROM raw_calls) - (SELECT count(*) FROM clean_calls) AS rows_collapsed_or_resolved, 'Conflicting call ids quarantined; one copy per call id; orphans dropped; account fan-out kept' AS treatment
UNION ALL
SELECT 'payments' AS dataset, (SELECT count(*) FROM raw_payments) AS raw_rows, (SELECT count(DISTINCT lower(payment_id)) FROM stg_payments) AS distinct_business_ids, (SELECT count(*) FROM clean_payments) AS clean_rows, (SELECT count(*) FROM raw_payments) - (SELECT count(*) FROM clean_payments) AS rows_collapsed_or_resolved, 'Conflicting payment ids quarantined; one copy per payment id; orphans dropped; account fan-out kept' AS treatment
UNION ALL
SELECT 'whatsapp_events' AS dataset, (SELECT count(*) FROM raw_whatsapp_events) AS raw_rows, (SELECT count(DISTINCT lower(whatsapp_event_id)) FROM stg_whatsapp_events) AS distinct_business_ids, (SELECT count(*) FROM clean_whatsapp_events) AS clean_rows, (SELECT count(*) FROM raw_whatsapp_events) - (SELECT count(*) FROM clean_whatsapp_events) AS rows_collapsed_or_resolved, 'Conflicting event ids quarantined; one copy per event id; orphans dropped; account fan-out kept' AS treatment
