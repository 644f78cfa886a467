, firsts AS (
    SELECT rocket_id, CAST(min(launch_date_utc) AS DATE) AS first_launch_date
    FROM silver_launches WHERE is_upcoming = false GROUP BY rocket_id
)
SELECT r.rocket_id, r.first_flight_date, f.first_launch_date,
       CAST(f.first_launch_date - r.first_flight_date AS INTEGER) AS days_apart
FROM silver_rockets r JOIN firsts f ON f.rocket_id = r.rocket_id
WHERE r.first_flight_date IS NOT NULL AND f.first_launch_date IS NOT NULL AND r.first_flight_date <> f.first_launch_date
