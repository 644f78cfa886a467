, ordered AS (
    SELECT fetch_id, pos, id AS launch_id, fetched_at, CAST(json(record) AS VARCHAR) AS cur,
           lag(CAST(json(record) AS VARCHAR)) OVER w AS prev, row_number() OVER w AS rn
    FROM accepted WHERE endpoint = 'launches'
    WINDOW w AS (PARTITION BY id ORDER BY fetched_at, fetch_id, pos)
)
SELECT o.fetch_id, o.pos, o.launch_id, o.fetched_at, l.run_id,
       CASE WHEN o.rn = 1 THEN 'insert' WHEN o.prev <> o.cur THEN 'update' ELSE 'unchanged' END AS change_type
FROM ordered o LEFT JOIN log l ON l.fetch_id = o.fetch_id
