SELECT r.run_id, r.state,
       count(f.fetch_id) FILTER (WHERE f.endpoint = 'launches' AND f.status IN ('accepted', 'empty')) AS launch_pages,
       count(f.fetch_id) FILTER (WHERE f.endpoint = 'rockets' AND f.status IN ('accepted', 'empty')) AS rocket_pages,
       count(f.fetch_id) FILTER (WHERE f.endpoint = 'launchpads' AND f.status IN ('accepted', 'empty'))
           AS launchpad_pages,
       count(f.fetch_id) FILTER (WHERE f.status IN ('failed', 'rejected')) AS bad_requests,
       count(f.fetch_id) FILTER (WHERE f.status IN ('failed', 'rejected')) = 0 AS complete
FROM load_runs r LEFT JOIN fetch_status f ON f.run_id = r.run_id
GROUP BY r.run_id, r.state
