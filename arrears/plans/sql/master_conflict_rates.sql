SELECT 'borrower' AS entity, count(*) AS canonical_entities, sum(borrower_conflict_flag) AS conflicting_entities,
  CAST(sum(borrower_conflict_flag) AS DOUBLE) / NULLIF(count(*), 0) AS conflict_rate FROM clean_borrowers
UNION ALL
SELECT 'agent', count(*), sum(agent_conflict_flag), CAST(sum(agent_conflict_flag) AS DOUBLE) / NULLIF(count(*), 0) FROM clean_agents
