SELECT * FROM complaint_rollup
