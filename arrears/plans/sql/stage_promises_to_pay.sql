SELECT * FROM stg_promises_to_pay
