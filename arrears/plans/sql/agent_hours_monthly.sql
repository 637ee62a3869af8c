SELECT * FROM agent_hours_monthly
