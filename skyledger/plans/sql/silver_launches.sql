SELECT * FROM silver_launches
