SELECT * FROM targeted_account_month
