SELECT * FROM observed_months
