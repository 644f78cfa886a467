, flags AS (
    SELECT id, fetched_at, fetch_id, pos, record ->> '$.upcoming' AS up,
           coalesce((record ->> '$.success') IN ('true', 'false'), false) AS has_outcome,
           sum(CASE WHEN (record ->> '$.upcoming') = 'true' THEN 1 ELSE 0 END) OVER (
               PARTITION BY id ORDER BY fetched_at, fetch_id, pos
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ups_before
    FROM accepted WHERE endpoint = 'launches'
),
firsts AS (
    SELECT id, first(fetched_at ORDER BY fetched_at, fetch_id, pos) AS first_at,
           first(has_outcome ORDER BY fetched_at, fetch_id, pos) AS o
    FROM flags WHERE up = 'false' AND ups_before > 0 GROUP BY id
)
SELECT CAST(date_trunc('month', first_at) AS DATE) AS month, count(*) AS n_completed,
       count(*) FILTER (WHERE o) AS n_with_outcome
FROM firsts GROUP BY 1
