SELECT * FROM clean_complaints
