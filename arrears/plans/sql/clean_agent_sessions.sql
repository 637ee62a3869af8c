SELECT * FROM clean_agent_sessions
