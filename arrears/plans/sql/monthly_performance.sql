SELECT month_start, is_complete_month, account_population, clean_successful_recovery, unique_paying_accounts,
  targeted_accounts, recovery_per_targeted_account, targeted_account_payer_conversion, contact_rate, ptp_kept_rate
FROM monthly_recovery_kpis
