SELECT * FROM clean_call_dispositions
