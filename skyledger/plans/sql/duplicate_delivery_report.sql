, per_fetch AS (
    SELECT endpoint, fetch_id, sum(copies) - count(*) AS repeated_rows FROM elements GROUP BY endpoint, fetch_id
),
repeated AS (
    SELECT endpoint, fetch_id, count(*) AS repeated_ids
    FROM (SELECT endpoint, fetch_id, record ->> '$.id' AS id FROM classified
          WHERE reason IS NULL OR reason = 'id_too_long'
          GROUP BY endpoint, fetch_id, record ->> '$.id' HAVING count(*) > 1) d
    GROUP BY endpoint, fetch_id
)
SELECT p.endpoint, p.fetch_id, CAST(p.repeated_rows AS BIGINT) AS repeated_rows,
       CAST(coalesce(r.repeated_ids, 0) AS BIGINT) AS repeated_ids
FROM per_fetch p LEFT JOIN repeated r ON r.endpoint = p.endpoint AND r.fetch_id = p.fetch_id
WHERE p.repeated_rows > 0 OR coalesce(r.repeated_ids, 0) > 0
