, counts(table_name, row_count) AS (
    SELECT 'bronze.launches', count(*) FROM current_records WHERE endpoint = 'launches'
    UNION ALL SELECT 'bronze.rockets', count(*) FROM current_records WHERE endpoint = 'rockets'
    UNION ALL SELECT 'bronze.launchpads', count(*) FROM current_records WHERE endpoint = 'launchpads'
    UNION ALL SELECT 'silver.launches', count(*) FROM silver_launches
    UNION ALL SELECT 'silver.rockets', count(*) FROM silver_rockets
    UNION ALL SELECT 'silver.launchpads', count(*) FROM silver_launchpads
    UNION ALL SELECT 'silver.launches_enriched', count(*) FROM launches_enriched
    UNION ALL SELECT 'gold.launches_by_year', count(*) FROM gold_by_year WHERE (SELECT checks_failed FROM gate) = 0
    UNION ALL SELECT 'gold.launches_by_rocket', count(*) FROM gold_by_rocket WHERE (SELECT checks_failed FROM gate) = 0
    UNION ALL SELECT 'gold.launchpad_summary', count(*) FROM gold_by_pad WHERE (SELECT checks_failed FROM gate) = 0
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM counts
WHERE table_name NOT LIKE 'gold.%' OR (SELECT checks_failed FROM gate) = 0
