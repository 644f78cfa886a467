, kept AS (
    SELECT id, fetched_at, fetch_id, pos, (record ->> '$.success') = 'true' AS v
    FROM accepted WHERE endpoint = 'launches' AND (record ->> '$.success') IN ('true', 'false')
),
marked AS (
    SELECT *, lag(v) OVER (PARTITION BY id ORDER BY fetched_at, fetch_id, pos) AS pv FROM kept
)
SELECT id AS launch_id,
       first(v ORDER BY fetched_at, fetch_id, pos) AS first_value,
       last(v ORDER BY fetched_at, fetch_id, pos) AS last_value,
       CAST(count(*) FILTER (WHERE pv IS NOT NULL AND pv <> v) AS INTEGER) AS n_changes,
       max(fetched_at) FILTER (WHERE pv IS NOT NULL AND pv <> v) AS last_changed_at
FROM marked GROUP BY id HAVING bool_or(v) AND bool_or(NOT v)
