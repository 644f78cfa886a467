SELECT * FROM gold_by_year ORDER BY year
