SELECT * FROM silver_launchpads
