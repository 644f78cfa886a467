, ordered AS (
    SELECT coalesce(rocket_id, '') AS rocket_id, coalesce(is_success, false) AS ok,
           row_number() OVER (PARTITION BY coalesce(rocket_id, '') ORDER BY launch_date_utc, launch_id) AS rn,
           sum(CASE WHEN coalesce(is_success, false) THEN 0 ELSE 1 END) OVER (
               PARTITION BY coalesce(rocket_id, '') ORDER BY launch_date_utc, launch_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS breaks
    FROM completed
),
runs AS (
    SELECT rocket_id, breaks, count(*) FILTER (WHERE ok) AS run FROM ordered GROUP BY rocket_id, breaks
),
last_break AS (
    SELECT rocket_id, count(*) AS completed, max(rn) FILTER (WHERE NOT ok) AS last_bad FROM ordered GROUP BY rocket_id
)
SELECT b.rocket_id, b.completed, CAST(max(r.run) AS INTEGER) AS longest_streak,
       CAST(b.completed - coalesce(b.last_bad, 0) AS INTEGER) AS current_streak
FROM last_break b JOIN runs r ON r.rocket_id = b.rocket_id
GROUP BY b.rocket_id, b.completed, b.last_bad
