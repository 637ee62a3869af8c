SELECT * FROM clean_calls
