SELECT * FROM clean_promises_to_pay
