SELECT * FROM stg_complaints
