SELECT r.rocket_id, r.rocket_name, r.success_rate_pct AS stated_pct, g.success_rate_pct AS observed_pct,
       CAST(coalesce(g.total_launches, 0) AS BIGINT) AS total_launches,
       g.success_rate_pct - CAST(r.success_rate_pct AS DOUBLE) AS gap_pct
FROM silver_rockets r LEFT JOIN gold_by_rocket g ON g.rocket_id = r.rocket_id
