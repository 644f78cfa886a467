, texts AS (
    SELECT id AS rocket_id, fetched_at, fetch_id, pos,
           record ->> '$.name' AS name, record ->> '$.country' AS country,
           record ->> '$.cost_per_launch' AS cost_per_launch, record ->> '$.first_flight' AS first_flight,
           record ->> '$.active' AS active, record ->> '$.success_rate_pct' AS success_rate_pct
    FROM accepted WHERE endpoint = 'rockets'
),
marked AS (
    SELECT *, CASE WHEN row_number() OVER w = 1 THEN 1
                   WHEN (lag(name) OVER w IS NOT DISTINCT FROM name) AND (lag(country) OVER w IS NOT DISTINCT FROM country)
                    AND (lag(cost_per_launch) OVER w IS NOT DISTINCT FROM cost_per_launch)
                    AND (lag(first_flight) OVER w IS NOT DISTINCT FROM first_flight)
                    AND (lag(active) OVER w IS NOT DISTINCT FROM active)
                    AND (lag(success_rate_pct) OVER w IS NOT DISTINCT FROM success_rate_pct) THEN 0
                   ELSE 1 END AS s
    FROM texts
    WINDOW w AS (PARTITION BY rocket_id ORDER BY fetched_at, fetch_id, pos)
),
firsts AS (
    SELECT *, sum(s) OVER (PARTITION BY rocket_id ORDER BY fetched_at, fetch_id, pos ROWS UNBOUNDED PRECEDING) AS version
    FROM marked
)
SELECT rocket_id, CAST(version AS INTEGER) AS version, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY rocket_id ORDER BY version) AS valid_to,
       name, country, cost_per_launch, first_flight, active, success_rate_pct
FROM firsts WHERE s = 1
