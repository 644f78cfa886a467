SELECT c.dag_run_id, count(*) AS n_ids, any_value(r.run_type) AS run_type, any_value(r.state) AS state
FROM current_records c LEFT JOIN load_runs r ON r.run_id = c.dag_run_id
WHERE c.endpoint = 'launches'
GROUP BY c.dag_run_id
