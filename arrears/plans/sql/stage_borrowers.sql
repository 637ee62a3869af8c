SELECT * FROM stg_borrowers
