SELECT * FROM stg_call_dispositions
