SELECT month_start, agent_id, employee_code, agent_name, team, master_vendor_id, joined_at, agent_conflict_flag,
  tenure_bucket, count(*) AS calls,
  sum(CASE WHEN upper(direction) = 'OUTBOUND' THEN 1 ELSE 0 END) AS outbound_calls,
  sum(CASE WHEN upper(direction) = 'OUTBOUND' AND upper(call_status) = 'ANSWERED' THEN 1 ELSE 0 END) AS answered_outbound_calls,
  CAST(sum(CASE WHEN upper(direction) = 'OUTBOUND' AND upper(call_status) = 'ANSWERED' THEN 1 ELSE 0 END) AS DOUBLE)
    / NULLIF(sum(CASE WHEN upper(direction) = 'OUTBOUND' THEN 1 ELSE 0 END), 0) AS contact_rate
FROM (
  SELECT c.*, a.employee_code, a.agent_name, a.team, a.vendor_id AS master_vendor_id, a.joined_at, a.agent_conflict_flag,
    CASE WHEN a.joined_at IS NULL THEN 'UNKNOWN'
      WHEN months_elapsed < 3 THEN '<3M' WHEN months_elapsed < 6 THEN '3-5M' WHEN months_elapsed < 12 THEN '6-11M'
      ELSE '12M+' END AS tenure_bucket
  FROM (
    SELECT c.*, ag.joined_at AS j,
      (year(c.event_at_ist) * 12 + month(c.event_at_ist)) - (year(ag.joined_at) * 12 + month(ag.joined_at))
        - CASE WHEN strftime(c.event_at_ist, '%d %H:%M:%S.%f') < strftime(ag.joined_at, '%d %H:%M:%S.%f') THEN 1 ELSE 0 END
        AS months_elapsed
    FROM clean_calls c LEFT JOIN clean_agents ag ON ag.agent_id = c.agent_id
  ) c LEFT JOIN clean_agents a ON a.agent_id = c.agent_id
) GROUP BY month_start, agent_id, employee_code, agent_name, team, master_vendor_id, joined_at, agent_conflict_flag, tenure_bucket
