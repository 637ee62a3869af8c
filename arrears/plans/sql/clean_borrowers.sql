SELECT * FROM clean_borrowers
