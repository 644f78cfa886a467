SELECT CAST(year(launch_date_utc) AS INTEGER) AS year, count(*) AS launches,
       count(cost_per_launch) AS launches_with_cost, CAST(sum(cost_per_launch) AS BIGINT) AS total_cost
FROM completed GROUP BY 1
