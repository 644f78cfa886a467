SELECT region, launchpad_id, launchpad_name, total_launches, success_rate_pct,
       CAST(rank() OVER (PARTITION BY region ORDER BY success_rate_pct DESC) AS INTEGER) AS rank_in_region
FROM gold_by_pad
