SELECT r.rocket_id, r.rocket_name,
       CAST((SELECT count(*) FROM silver_launches l WHERE l.rocket_id = r.rocket_id AND l.is_upcoming = true) AS BIGINT)
           AS n_upcoming
FROM silver_rockets r
WHERE r.is_active = true
  AND NOT EXISTS (SELECT 1 FROM silver_launches l WHERE l.rocket_id = r.rocket_id AND l.is_upcoming = false)
