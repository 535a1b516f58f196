WITH RECURSIVE active AS (
    SELECT DISTINCT donor_id, year(visit_date) AS y
    FROM visits
    WHERE donor_id IS NOT NULL AND year(visit_date) - birth_date <= 65
), base AS (
    SELECT max(y) - 1 AS base_year FROM active HAVING count(*) > 0
), followed AS (
    SELECT donor_id, base_year, min(y) AS first_year,
        unnest(generate_series(min(y), base_year)) AS y
    FROM active, base
    GROUP BY donor_id, base_year
), states AS (
    SELECT y, base_year, first_year, least(y - max(active.y) OVER history, 3) AS idle,
        lead(active.y) OVER history IS NOT NULL AS came_next
    FROM followed LEFT JOIN active USING (donor_id, y)
    WINDOW history AS (PARTITION BY donor_id ORDER BY y)
), levels AS (
    SELECT idle, count(*) FILTER (y = base_year) AS donors,
        count(*) FILTER (first_year = base_year) AS newcomers,
        coalesce(avg(came_next::INT) FILTER (y < base_year), 0) AS rate
    FROM range(4) AS every_level (idle) LEFT JOIN states USING (idle)
    GROUP BY idle
), projected AS (
    SELECT 0 AS ahead, list(donors::DOUBLE ORDER BY idle) AS d, list(rate ORDER BY idle) AS r,
        sum(newcomers) AS newcomers
    FROM levels
    UNION ALL
    SELECT ahead + 1, [
        newcomers + list_dot_product(d, r), d[1] * (1 - r[1]), d[2] * (1 - r[2]),
        d[3] * (1 - r[3]) + d[4] * (1 - r[4])
    ], r, newcomers
    FROM projected
    WHERE ahead < 10
)
SELECT (base_year + ahead)::INT AS projected_year, unnest([0, 1, 2, 3]) AS idle_years,
    unnest(d) AS donors
FROM projected, base
WHERE ahead > 0
