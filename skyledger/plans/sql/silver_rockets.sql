SELECT * FROM silver_rockets
