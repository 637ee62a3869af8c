SELECT * FROM ptp_rollup
