SELECT year, total_launches, success_rate_pct FROM gold_by_year ORDER BY total_launches DESC, year ASC LIMIT 1
