SELECT * FROM clean_targeting
