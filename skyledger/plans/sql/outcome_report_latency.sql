, reported AS (
    SELECT id, min(fetched_at) AS first_reported_at FROM accepted
    WHERE endpoint = 'launches' AND (record ->> '$.success') IN ('true', 'false')
    GROUP BY id
)
SELECT s.launch_id, s.rocket_id, s.launch_date_utc, r.first_reported_at,
       (epoch_us(r.first_reported_at) - epoch_us(s.launch_date_utc)) / 3600e6 AS latency_hours
FROM silver_launches s JOIN reported r ON r.id = s.launch_id
WHERE s.is_upcoming = false AND s.is_success IS NOT NULL
