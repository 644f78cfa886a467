, ordered AS (
    SELECT rocket_id, launch_date_utc, is_success,
           row_number() OVER (PARTITION BY rocket_id ORDER BY launch_date_utc, launch_id) - 1 AS seq
    FROM silver_launches WHERE is_upcoming = false
)
SELECT rocket_id,
       CAST(coalesce(min(seq) FILTER (WHERE is_success), count(*)) AS BIGINT) AS attempts_before_success,
       arg_min(launch_date_utc, seq) FILTER (WHERE is_success) AS first_success_at
FROM ordered GROUP BY rocket_id
