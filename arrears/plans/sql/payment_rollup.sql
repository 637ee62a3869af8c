SELECT * FROM payment_rollup
