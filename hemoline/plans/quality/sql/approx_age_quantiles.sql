WITH years AS (
    SELECT year(visit_date)::INT AS visit_year, count(*) AS visits,
        list(year(visit_date) - birth_date ORDER BY birth_date DESC) AS ages
    FROM visits
    WHERE visit_date IS NOT NULL AND birth_date IS NOT NULL
    GROUP BY ALL
)
SELECT visit_year, percentile, visits, ages[(percentile * visits + 99) // 100]::INT AS age
FROM years, (VALUES (1), (25), (50), (75), (99)) AS percentiles (percentile)
