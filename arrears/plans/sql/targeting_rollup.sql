SELECT * FROM targeting_rollup
