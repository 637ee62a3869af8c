SELECT * FROM clean_payments
