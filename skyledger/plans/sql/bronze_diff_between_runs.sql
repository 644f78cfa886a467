, cutoffs AS (
    SELECT r.run_id,
           coalesce((SELECT max(fetched_at) FROM log l WHERE l.run_id = r.run_id AND l.endpoint = 'launches'),
                    timezone('UTC', r.started_at)) AS t
    FROM load_runs r
    WHERE r.run_id IN ('scheduled__2025-06-30T06:00:00+00:00', 'scheduled__2025-12-31T06:00:00+00:00')
),
states AS (
    SELECT c.run_id, a.id, CAST(json(a.record) AS VARCHAR) AS canon, lg.run_id AS dag_run_id
    FROM cutoffs c JOIN accepted a ON a.endpoint = 'launches' AND a.fetched_at <= c.t
    LEFT JOIN log lg ON lg.fetch_id = a.fetch_id
    QUALIFY row_number() OVER (PARTITION BY c.run_id, a.id ORDER BY a.fetched_at DESC, a.fetch_id DESC, a.pos DESC) = 1
),
a AS (SELECT * FROM states WHERE run_id = 'scheduled__2025-06-30T06:00:00+00:00'),
b AS (SELECT * FROM states WHERE run_id = 'scheduled__2025-12-31T06:00:00+00:00')
SELECT b.id, CASE WHEN a.id IS NULL THEN 'inserted' ELSE 'updated' END AS change, b.dag_run_id
FROM b LEFT JOIN a ON a.id = b.id
WHERE a.id IS NULL OR a.canon <> b.canon
