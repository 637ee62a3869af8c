SELECT * FROM stg_daily_targeting
