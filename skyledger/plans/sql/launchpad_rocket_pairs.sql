SELECT launchpad_id, rocket_id, count(*) AS launches, count(*) FILTER (WHERE is_success) AS successes,
       min(launch_date_utc) AS first_launch_at, max(launch_date_utc) AS last_launch_at
FROM silver_launches
WHERE is_upcoming = false AND rocket_id IS NOT NULL AND rocket_id <> '' AND launchpad_id IS NOT NULL
      AND launchpad_id <> ''
GROUP BY launchpad_id, rocket_id
