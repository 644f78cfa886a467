SELECT launch_id, mission_name, launch_date_utc, rocket_name, launchpad_name
FROM launches_enriched WHERE is_upcoming = true ORDER BY launch_date_utc, launch_id
