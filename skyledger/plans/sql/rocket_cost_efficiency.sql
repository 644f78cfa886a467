SELECT coalesce(rocket_id, '') AS rocket_id, coalesce(rocket_name, '') AS rocket_name,
       CAST(sum(cost_per_launch) AS BIGINT) AS total_cost,
       count(*) FILTER (WHERE is_success) AS successful_launches,
       CASE WHEN count(*) FILTER (WHERE is_success) > 0
            THEN CAST(sum(cost_per_launch) AS DOUBLE) / count(*) FILTER (WHERE is_success) END AS cost_per_success
FROM completed
GROUP BY coalesce(rocket_id, ''), coalesce(rocket_name, '')
