SELECT CAST(fetched_at AS DATE) AS day, endpoint, count(*) AS n_requests,
       count(*) FILTER (WHERE status = 'failed') AS n_failed,
       count(*) FILTER (WHERE status = 'rejected') AS n_rejected,
       count(*) FILTER (WHERE status = 'empty') AS n_empty,
       count(*) FILTER (WHERE status = 'accepted') AS n_accepted,
       CAST(coalesce(sum(n_rows) FILTER (WHERE status = 'accepted'), 0) AS BIGINT) AS n_elements
FROM fetch_status GROUP BY 1, 2
