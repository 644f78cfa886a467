SELECT g.year, g.total_launches, g.total_launches - p.total_launches AS delta_launches,
       CAST(g.success_rate_pct - p.success_rate_pct AS DOUBLE) AS delta_rate_pct
FROM gold_by_year g LEFT JOIN gold_by_year p ON p.year = g.year - 1
