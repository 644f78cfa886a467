, ordered AS (
    SELECT launch_id, rocket_id,
           count(*) OVER w AS prior,
           count(*) FILTER (WHERE is_success) OVER w AS wins
    FROM silver_launches WHERE is_upcoming = false
    WINDOW w AS (PARTITION BY rocket_id ORDER BY launch_date_utc, launch_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT launch_id, rocket_id, CAST(prior AS INTEGER) AS prior_launches,
       CASE WHEN prior > 0 THEN CAST(wins AS DOUBLE) / prior * 100 END AS prior_success_rate_pct
FROM ordered
