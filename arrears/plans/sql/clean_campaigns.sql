SELECT * FROM clean_campaigns
