, ordered AS (
    SELECT endpoint, fetched_at,
           lag(CAST(json(record) AS VARCHAR)) OVER w AS prev, CAST(json(record) AS VARCHAR) AS cur,
           row_number() OVER w AS rn
    FROM accepted
    WINDOW w AS (PARTITION BY endpoint, id ORDER BY fetched_at, fetch_id, pos)
),
changed AS (
    SELECT endpoint, max(fetched_at) AS last_change_at FROM ordered WHERE rn = 1 OR prev <> cur GROUP BY endpoint
),
req AS (
    SELECT endpoint, max(fetched_at) AS last_request_at,
           max(fetched_at) FILTER (WHERE status = 'accepted') AS last_accepted_at,
           count(*) FILTER (WHERE status IN ('failed', 'rejected')) AS bad_requests
    FROM fetch_status GROUP BY endpoint
)
SELECT r.endpoint, r.last_request_at, r.last_accepted_at, c.last_change_at,
       (epoch_us(r.last_request_at) - epoch_us(r.last_accepted_at)) / 3600e6 AS hours_since_accepted,
       (epoch_us(r.last_request_at) - epoch_us(c.last_change_at)) / 3600e6 AS hours_since_change,
       CAST(r.bad_requests AS BIGINT) AS bad_requests
FROM req r LEFT JOIN changed c ON c.endpoint = r.endpoint
