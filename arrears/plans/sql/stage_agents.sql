SELECT * FROM stg_agents
