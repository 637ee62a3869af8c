SELECT 'raw_borrowers' AS table_name, count(*) AS rows FROM raw_borrowers
UNION ALL SELECT 'raw_accounts' AS table_name, count(*) AS rows FROM raw_accounts
UNION ALL SELECT 'raw_agents' AS table_name, count(*) AS rows FROM raw_agents
UNION ALL SELECT 'raw_agent_sessions' AS table_name, count(*) AS rows FROM raw_agent_sessions
UNION ALL SELECT 'raw_campaigns' AS table_name, count(*) AS rows FROM raw_campaigns
UNION ALL SELECT 'raw_daily_targeting' AS table_name, count(*) AS rows FROM raw_daily_targeting
UNION ALL SELECT 'raw_calls' AS table_name, count(*) AS rows FROM raw_calls
UNION ALL SELECT 'raw_call_dispositions' AS table_name, count(*) AS rows FROM raw_call_dispositions
UNION ALL SELECT 'raw_whatsapp_events' AS table_name, count(*) AS rows FROM raw_whatsapp_events
UNION ALL SELECT 'raw_promises_to_pay' AS table_name, count(*) AS rows FROM raw_promises_to_pay
UNION ALL SELECT 'raw_payments' AS table_name, count(*) AS rows FROM raw_payments
UNION ALL SELECT 'raw_complaints' AS table_name, count(*) AS rows FROM raw_complaints
