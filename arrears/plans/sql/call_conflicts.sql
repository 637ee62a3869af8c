SELECT * FROM call_conflicts
