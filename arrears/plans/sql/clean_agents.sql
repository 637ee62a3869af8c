SELECT * FROM clean_agents
