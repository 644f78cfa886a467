SELECT r.country, count(*) AS launches, count(*) FILTER (WHERE l.is_success) AS successes,
       round_even(CAST(count(*) FILTER (WHERE l.is_success) AS DOUBLE) / count(*) * 100 * 100, 0) / 100
           AS success_rate_pct
FROM silver_launches l LEFT JOIN silver_rockets r ON l.rocket_id = r.rocket_id
WHERE l.is_upcoming = false
GROUP BY r.country
