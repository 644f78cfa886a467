SELECT CAST(checks_run AS INTEGER) AS checks_run, CAST(checks_failed AS INTEGER) AS checks_failed,
       checks_failed = 0 AS gold_published
FROM gate
