WITH active AS (
    SELECT DISTINCT donor_id, year(visit_date) AS y
    FROM visits
    WHERE donor_id IS NOT NULL AND year(visit_date) - birth_date <= 65
), followed AS (
    SELECT donor_id, min(y) AS first_year,
        unnest(generate_series(min(y), (SELECT max(y) FROM active))) AS y
    FROM active
    GROUP BY donor_id
), states AS (
    SELECT y, first_year, active.y IS NOT NULL AS came,
        lag(active.y IS NOT NULL, 1, false) OVER (PARTITION BY donor_id ORDER BY y) AS came_before
    FROM followed LEFT JOIN active USING (donor_id, y)
)
SELECT y::INT AS visit_year, count(*) FILTER (came) AS active_donors,
    count(*) FILTER (y = first_year) AS joined, count(*) FILTER (came AND came_before) AS retained,
    count(*) FILTER (came AND NOT came_before AND y > first_year) AS won_back,
    count(*) FILTER (came_before AND NOT came) AS lapsed
FROM states
GROUP BY y
