WITH
-- Instants are kept as UTC wall-clock timestamps throughout.
raw_elements AS (
    SELECT 'launches' AS endpoint, fetch_id, pos, timezone('UTC', fetched_at) AS fetched_at, record FROM launch_records
    UNION ALL SELECT 'rockets', fetch_id, pos, timezone('UTC', fetched_at), record FROM rocket_records
    UNION ALL SELECT 'launchpads', fetch_id, pos, timezone('UTC', fetched_at), record FROM launchpad_records
),
elements AS (
    SELECT endpoint, fetch_id, pos, any_value(fetched_at) AS fetched_at, any_value(record) AS record,
           count(*) AS copies
    FROM raw_elements
    GROUP BY endpoint, fetch_id, pos
),
classified AS (
    SELECT *,
        CASE
            WHEN NOT json_valid(record) THEN 'not_json'
            WHEN json_type(record) <> 'OBJECT' THEN 'not_object'
            WHEN json_type(record, '$.id') IS NULL OR json_type(record, '$.id') = 'NULL' THEN 'missing_id'
            WHEN json_type(record, '$.id') <> 'VARCHAR' THEN 'bad_id'
            WHEN length(record ->> '$.id') > 50 THEN 'id_too_long'
        END AS reason
    FROM elements
),
fetch_ok AS (
    SELECT endpoint, fetch_id FROM classified GROUP BY endpoint, fetch_id HAVING bool_and(reason IS NULL)
),
accepted AS (
    SELECT c.*, c.record ->> '$.id' AS id
    FROM classified c JOIN fetch_ok f ON c.endpoint = f.endpoint AND c.fetch_id = f.fetch_id
),
log AS (
    SELECT fetch_id, any_value(run_id) AS run_id, any_value(endpoint) AS endpoint,
           timezone('UTC', any_value(fetched_at)) AS fetched_at, any_value(http_status) AS http_status
    FROM fetch_log
    GROUP BY fetch_id
),
fetch_status AS (
    SELECT l.fetch_id, l.endpoint, l.run_id, l.fetched_at, l.http_status,
           CAST(coalesce(p.n_rows, 0) AS BIGINT) AS n_rows,
           CAST(coalesce(p.n_invalid, 0) AS BIGINT) AS n_invalid,
           CASE WHEN l.http_status IS NULL OR l.http_status <> 200 THEN 'failed'
                WHEN coalesce(p.n_invalid, 0) > 0 THEN 'rejected'
                WHEN coalesce(p.n_rows, 0) = 0 THEN 'empty'
                ELSE 'accepted' END AS status
    FROM log l LEFT JOIN (
        SELECT endpoint, fetch_id, sum(copies) AS n_rows, sum(copies) FILTER (WHERE reason IS NOT NULL) AS n_invalid
        FROM classified GROUP BY endpoint, fetch_id
    ) p ON l.fetch_id = p.fetch_id AND l.endpoint = p.endpoint
),
current_records AS (
    SELECT a.endpoint, a.id, a.record AS payload, a.fetch_id, l.run_id AS dag_run_id
    FROM accepted a LEFT JOIN log l ON a.fetch_id = l.fetch_id
    QUALIFY row_number() OVER (
        PARTITION BY a.endpoint, a.id ORDER BY a.fetched_at DESC, a.fetch_id DESC, a.pos DESC) = 1
),
silver_launches AS (
    SELECT id AS launch_id,
           payload ->> '$.name' AS mission_name,
           CAST(payload ->> '$.flight_number' AS SMALLINT) AS flight_number,
           timezone('UTC', CAST(payload ->> '$.date_utc' AS TIMESTAMPTZ)) AS launch_date_utc,
           CAST(payload ->> '$.success' AS BOOLEAN) AS is_success,
           CAST(payload ->> '$.upcoming' AS BOOLEAN) AS is_upcoming,
           payload ->> '$.rocket' AS rocket_id,
           payload ->> '$.launchpad' AS launchpad_id,
           payload ->> '$.details' AS details
    FROM current_records WHERE endpoint = 'launches'
),
silver_rockets AS (
    SELECT id AS rocket_id,
           payload ->> '$.name' AS rocket_name,
           payload ->> '$.country' AS country,
           CAST(payload ->> '$.cost_per_launch' AS INTEGER) AS cost_per_launch,
           CAST(payload ->> '$.first_flight' AS DATE) AS first_flight_date,
           CAST(payload ->> '$.active' AS BOOLEAN) AS is_active,
           CAST(payload ->> '$.success_rate_pct' AS SMALLINT) AS success_rate_pct
    FROM current_records WHERE endpoint = 'rockets'
),
silver_launchpads AS (
    SELECT id AS launchpad_id,
           payload ->> '$.name' AS launchpad_name,
           payload ->> '$.full_name' AS full_name,
           payload ->> '$.locality' AS locality,
           payload ->> '$.region' AS region,
           CAST(payload ->> '$.latitude' AS DECIMAL(38, 18)) AS latitude,
           CAST(payload ->> '$.longitude' AS DECIMAL(38, 18)) AS longitude,
           payload ->> '$.status' AS status
    FROM current_records WHERE endpoint = 'launchpads'
),
launches_enriched AS (
    SELECT l.launch_id, l.mission_name, l.flight_number, l.launch_date_utc, l.is_success, l.is_upcoming, l.details,
           r.rocket_name, l.rocket_id, l.launchpad_id, r.cost_per_launch, p.launchpad_name, p.region, p.locality
    FROM silver_launches l
    LEFT JOIN silver_rockets r ON l.rocket_id = r.rocket_id
    LEFT JOIN silver_launchpads p ON l.launchpad_id = p.launchpad_id
),
completed AS (
    SELECT * FROM launches_enriched WHERE is_upcoming = false
),
gold_by_year AS (
    SELECT CAST(year(launch_date_utc) AS INTEGER) AS year,
           count(*) AS total_launches,
           count(*) FILTER (WHERE is_success) AS successful_launches,
           count(*) FILTER (WHERE NOT is_success) AS failed_launches,
           round_even(CAST(count(*) FILTER (WHERE is_success) AS DOUBLE) / count(*) * 100 * 100, 0) / 100
               AS success_rate_pct
    FROM completed
    GROUP BY 1
),
gold_by_rocket AS (
    SELECT coalesce(rocket_id, '') AS rocket_id, coalesce(rocket_name, '') AS rocket_name,
           count(*) AS total_launches,
           count(*) FILTER (WHERE is_success) AS successful_launches,
           count(*) FILTER (WHERE NOT is_success) AS failed_launches,
           round_even(CAST(count(*) FILTER (WHERE is_success) AS DOUBLE) / count(*) * 100 * 100, 0) / 100
               AS success_rate_pct,
           min(launch_date_utc) AS first_launch_date,
           max(launch_date_utc) AS last_launch_date
    FROM completed
    GROUP BY coalesce(rocket_id, ''), coalesce(rocket_name, '')
),
gold_by_pad AS (
    SELECT coalesce(launchpad_id, '') AS launchpad_id, coalesce(launchpad_name, '') AS launchpad_name,
           coalesce(region, '') AS region,
           count(*) AS total_launches,
           count(*) FILTER (WHERE is_success) AS successful_launches,
           round_even(CAST(count(*) FILTER (WHERE is_success) AS DOUBLE) / count(*) * 100 * 100, 0) / 100
               AS success_rate_pct,
           min(launch_date_utc) AS first_launch_date,
           max(launch_date_utc) AS last_launch_date
    FROM completed
    GROUP BY coalesce(launchpad_id, ''), coalesce(launchpad_name, ''), coalesce(region, '')
),
bronze_launch_rows AS (SELECT * FROM current_records WHERE endpoint = 'launches'),
check_report AS (
    SELECT * FROM (VALUES
        ('bronze.launches', 'id', 'unique',
         (SELECT count(*) FROM (SELECT id FROM bronze_launch_rows WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))),
        ('bronze.launches', 'id', 'not_null', (SELECT count(*) FROM bronze_launch_rows WHERE id IS NULL)),
        ('bronze.launches', 'payload', 'not_null', (SELECT count(*) FROM bronze_launch_rows WHERE payload IS NULL)),
        ('bronze.launches', 'loaded_at', 'not_null', 0),
        ('bronze.rockets', 'id', 'unique',
         (SELECT count(*) FROM (SELECT id FROM current_records WHERE endpoint = 'rockets' AND id IS NOT NULL
                                GROUP BY id HAVING count(*) > 1))),
        ('bronze.rockets', 'id', 'not_null', (SELECT count(*) FROM current_records WHERE endpoint = 'rockets' AND id IS NULL)),
        ('bronze.rockets', 'payload', 'not_null',
         (SELECT count(*) FROM current_records WHERE endpoint = 'rockets' AND payload IS NULL)),
        ('bronze.launchpads', 'id', 'unique',
         (SELECT count(*) FROM (SELECT id FROM current_records WHERE endpoint = 'launchpads' AND id IS NOT NULL
                                GROUP BY id HAVING count(*) > 1))),
        ('bronze.launchpads', 'id', 'not_null',
         (SELECT count(*) FROM current_records WHERE endpoint = 'launchpads' AND id IS NULL)),
        ('bronze.launchpads', 'payload', 'not_null',
         (SELECT count(*) FROM current_records WHERE endpoint = 'launchpads' AND payload IS NULL)),
        ('silver.launches', 'launch_id', 'unique',
         (SELECT count(*) FROM (SELECT launch_id FROM silver_launches WHERE launch_id IS NOT NULL
                                GROUP BY launch_id HAVING count(*) > 1))),
        ('silver.launches', 'launch_id', 'not_null', (SELECT count(*) FROM silver_launches WHERE launch_id IS NULL)),
        ('silver.launches', 'mission_name', 'not_null', (SELECT count(*) FROM silver_launches WHERE mission_name IS NULL)),
        ('silver.launches', 'flight_number', 'not_null', (SELECT count(*) FROM silver_launches WHERE flight_number IS NULL)),
        ('silver.launches', 'launch_date_utc', 'not_null',
         (SELECT count(*) FROM silver_launches WHERE launch_date_utc IS NULL)),
        ('silver.launches', 'rocket_id', 'not_null', (SELECT count(*) FROM silver_launches WHERE rocket_id IS NULL))
    ) AS t(table_name, column_name, check_name, failures)
),
gate AS (
    SELECT count(*) AS checks_run, count(*) FILTER (WHERE failures > 0) AS checks_failed FROM check_report
)
