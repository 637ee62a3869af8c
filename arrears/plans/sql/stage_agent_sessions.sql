SELECT * FROM stg_agent_sessions
