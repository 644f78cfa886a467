SELECT coalesce(region, '') AS region, CAST(year(launch_date_utc) AS INTEGER) AS year,
       count(*) AS launches, count(*) FILTER (WHERE is_success) AS successes
FROM completed GROUP BY 1, 2
