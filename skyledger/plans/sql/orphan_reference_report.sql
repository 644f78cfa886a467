SELECT l.launch_id, 'rocket' AS kind, l.rocket_id AS missing_id, l.is_upcoming
FROM silver_launches l WHERE l.rocket_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_rockets r WHERE r.rocket_id = l.rocket_id)
UNION ALL
SELECT l.launch_id, 'launchpad', l.launchpad_id, l.is_upcoming
FROM silver_launches l WHERE l.launchpad_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_launchpads p WHERE p.launchpad_id = l.launchpad_id)
