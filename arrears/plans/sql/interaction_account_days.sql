SELECT * FROM interaction_account_days
