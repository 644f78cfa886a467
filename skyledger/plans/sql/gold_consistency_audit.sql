, totals AS (
    SELECT (SELECT sum(total_launches) FROM gold_by_year) AS y,
           (SELECT sum(total_launches) FROM gold_by_rocket) AS r,
           (SELECT sum(total_launches) FROM gold_by_pad) AS p,
           (SELECT count(*) FROM completed) AS e,
           (SELECT count(*) FROM gold_by_year WHERE successful_launches + failed_launches > total_launches)
         + (SELECT count(*) FROM gold_by_rocket WHERE successful_launches + failed_launches > total_launches)
         + (SELECT count(*) FROM gold_by_pad WHERE successful_launches > total_launches) AS o
),
checks(check_name, violations) AS (
    SELECT 'totals_by_rocket', abs(coalesce(r, 0) - coalesce(y, 0)) FROM totals
    UNION ALL SELECT 'totals_by_pad', abs(coalesce(p, 0) - coalesce(y, 0)) FROM totals
    UNION ALL SELECT 'totals_vs_enriched', abs(coalesce(y, 0) - e) FROM totals
    UNION ALL SELECT 'outcomes_within_total', o FROM totals
)
SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM checks
