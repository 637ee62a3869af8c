SELECT * FROM stg_calls
