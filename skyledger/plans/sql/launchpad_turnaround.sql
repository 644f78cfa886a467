, gaps AS (
    SELECT launchpad_id,
           (epoch_us(launch_date_utc) - epoch_us(lag(launch_date_utc) OVER (
               PARTITION BY launchpad_id ORDER BY launch_date_utc, launch_id))) / 86400e6 AS gap
    FROM silver_launches
    WHERE is_upcoming = false AND launchpad_id IS NOT NULL AND launchpad_id <> ''
)
SELECT launchpad_id, count(gap) AS n_gaps, min(gap) AS min_gap_days, median(gap) AS median_gap_days,
       avg(gap) AS mean_gap_days, max(gap) AS max_gap_days
FROM gaps WHERE gap IS NOT NULL GROUP BY launchpad_id
