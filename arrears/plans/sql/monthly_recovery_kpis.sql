SELECT * FROM monthly_recovery_kpis
