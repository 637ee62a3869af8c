SELECT * FROM targeted_monthly_kpis
