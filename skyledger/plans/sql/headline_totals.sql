SELECT count(*) AS all_launches,
       count(*) FILTER (WHERE is_upcoming = false) AS completed_launches,
       CAST(min(year(launch_date_utc)) FILTER (WHERE is_upcoming = false) AS INTEGER) AS first_launch_year
FROM launches_enriched
