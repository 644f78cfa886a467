SELECT * FROM gold_by_pad ORDER BY launchpad_id
