SELECT * FROM call_rollup
