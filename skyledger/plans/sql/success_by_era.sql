, eras(era, first_year, last_year) AS (
    VALUES ('1998-2004', 1998, 2004), ('2005-2009', 2005, 2009), ('2010-2014', 2010, 2014),
           ('2015-2019', 2015, 2019), ('2020-2024', 2020, 2024), ('2025-2029', 2025, 2029)
)
SELECT e.era, CAST(e.first_year AS INTEGER) AS first_year, CAST(e.last_year AS INTEGER) AS last_year,
       CAST(sum(g.total_launches) AS BIGINT) AS total_launches,
       CAST(sum(g.successful_launches) AS BIGINT) AS successful_launches,
       CAST(sum(g.failed_launches) AS BIGINT) AS failed_launches,
       round_even(CAST(sum(g.successful_launches) AS DOUBLE) / sum(g.total_launches) * 100 * 100, 0) / 100
           AS success_rate_pct
FROM gold_by_year g JOIN eras e ON g.year BETWEEN e.first_year AND e.last_year
GROUP BY e.era, e.first_year, e.last_year
