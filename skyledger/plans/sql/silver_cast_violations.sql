, current_keys AS (
    SELECT id, fetch_id, pos FROM accepted WHERE endpoint = 'launches'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) = 1
),
fields AS (
    SELECT a.fetch_id, a.pos, a.id, 'flight_number' AS column_name, a.record ->> '$.flight_number' AS raw_value,
           regexp_full_match(a.record ->> '$.flight_number', '\s*[+-]?[0-9]+\s*')
           AND TRY_CAST(trim(a.record ->> '$.flight_number') AS SMALLINT) IS NOT NULL AS ok
    FROM accepted a WHERE a.endpoint = 'launches'
    UNION ALL
    SELECT a.fetch_id, a.pos, a.id, 'launch_date_utc', a.record ->> '$.date_utc',
           regexp_full_match(a.record ->> '$.date_utc',
               '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
           AND TRY_CAST(a.record ->> '$.date_utc' AS TIMESTAMPTZ) IS NOT NULL
    FROM accepted a WHERE a.endpoint = 'launches'
    UNION ALL
    SELECT a.fetch_id, a.pos, a.id, 'is_success', a.record ->> '$.success',
           (a.record ->> '$.success') IN ('true', 'false')
    FROM accepted a WHERE a.endpoint = 'launches'
    UNION ALL
    SELECT a.fetch_id, a.pos, a.id, 'is_upcoming', a.record ->> '$.upcoming',
           (a.record ->> '$.upcoming') IN ('true', 'false')
    FROM accepted a WHERE a.endpoint = 'launches'
)
SELECT f.fetch_id, f.pos, f.id AS launch_id, f.column_name, f.raw_value,
       coalesce(c.fetch_id = f.fetch_id AND c.pos = f.pos, false) AS is_current
FROM fields f LEFT JOIN current_keys c ON c.id = f.id
WHERE f.raw_value IS NOT NULL AND NOT coalesce(f.ok, false)
