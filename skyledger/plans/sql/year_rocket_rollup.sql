SELECT 2 AS level, CAST(year(launch_date_utc) AS INTEGER) AS year, coalesce(rocket_id, '') AS rocket_id,
       count(*) AS total_launches, count(*) FILTER (WHERE is_success) AS successful_launches
FROM completed GROUP BY 2, 3
UNION ALL
SELECT 1, CAST(year(launch_date_utc) AS INTEGER), NULL, count(*), count(*) FILTER (WHERE is_success)
FROM completed GROUP BY 2
UNION ALL
SELECT 0, NULL, NULL, count(*), count(*) FILTER (WHERE is_success) FROM completed
