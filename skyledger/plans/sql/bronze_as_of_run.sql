, cutoff AS (
    SELECT coalesce(
        (SELECT max(fetched_at) FROM log
         WHERE run_id = 'scheduled__2025-06-30T06:00:00+00:00' AND endpoint = 'launches'),
        (SELECT timezone('UTC', started_at) FROM load_runs WHERE run_id = 'scheduled__2025-06-30T06:00:00+00:00')) AS t
)
SELECT a.id, a.record AS payload, l.run_id AS dag_run_id
FROM accepted a LEFT JOIN log l ON a.fetch_id = l.fetch_id
WHERE a.endpoint = 'launches' AND a.fetched_at <= (SELECT t FROM cutoff)
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY a.fetched_at DESC, a.fetch_id DESC, a.pos DESC) = 1
