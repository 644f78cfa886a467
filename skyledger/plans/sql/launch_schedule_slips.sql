, kept AS (
    SELECT id, fetched_at, fetch_id, pos, CAST(record ->> '$.date_utc' AS TIMESTAMPTZ) AS t
    FROM accepted
    WHERE endpoint = 'launches'
      AND regexp_full_match(record ->> '$.date_utc',
          '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
),
marked AS (
    SELECT *, lag(t) OVER (PARTITION BY id ORDER BY fetched_at, fetch_id, pos) AS pt FROM kept
)
SELECT id AS launch_id, CAST(count(*) FILTER (WHERE pt IS NOT NULL AND pt <> t) AS INTEGER) AS n_changes,
       timezone('UTC', first(t ORDER BY fetched_at, fetch_id, pos)) AS first_date_utc,
       timezone('UTC', last(t ORDER BY fetched_at, fetch_id, pos)) AS last_date_utc,
       (epoch_us(last(t ORDER BY fetched_at, fetch_id, pos)) - epoch_us(first(t ORDER BY fetched_at, fetch_id, pos)))
           / 86400e6 AS net_slip_days
FROM marked GROUP BY id HAVING count(*) FILTER (WHERE pt IS NOT NULL AND pt <> t) > 0
