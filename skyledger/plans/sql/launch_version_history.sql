, ordered AS (
    SELECT id AS launch_id, fetched_at, fetch_id, pos, record, CAST(json(record) AS VARCHAR) AS cur,
           lag(CAST(json(record) AS VARCHAR)) OVER w AS prev
    FROM accepted WHERE endpoint = 'launches'
    WINDOW w AS (PARTITION BY id ORDER BY fetched_at, fetch_id, pos)
),
numbered AS (
    SELECT *, CASE WHEN prev IS NOT DISTINCT FROM cur THEN 0 ELSE 1 END AS s,
           sum(CASE WHEN prev IS NOT DISTINCT FROM cur THEN 0 ELSE 1 END) OVER (
               PARTITION BY launch_id ORDER BY fetched_at, fetch_id, pos ROWS UNBOUNDED PRECEDING) AS version
    FROM ordered
),
firsts AS (
    SELECT launch_id, version, fetched_at AS valid_from, record AS payload, fetch_id AS first_fetch_id
    FROM numbered WHERE s = 1
)
SELECT launch_id, CAST(version AS INTEGER) AS version, valid_from,
       lead(valid_from) OVER (PARTITION BY launch_id ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY launch_id ORDER BY version) IS NULL AS is_current,
       payload, first_fetch_id
FROM firsts
