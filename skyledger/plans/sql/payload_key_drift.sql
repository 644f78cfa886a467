, entries AS (
    SELECT DISTINCT endpoint, fetch_id, pos, fetched_at, k.key_name,
           json_type(record, '$."' || k.key_name || '"') = 'NULL' AS is_null
    FROM accepted, unnest(json_keys(record)) AS k(key_name)
)
SELECT endpoint, key_name, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(*) AS n_rows, count(*) FILTER (WHERE is_null) AS n_null
FROM entries GROUP BY endpoint, key_name
