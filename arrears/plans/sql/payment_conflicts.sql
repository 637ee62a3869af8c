SELECT * FROM payment_conflicts
