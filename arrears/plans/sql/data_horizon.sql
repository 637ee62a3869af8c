SELECT * FROM data_horizon
