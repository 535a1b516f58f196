WITH active AS (
    SELECT DISTINCT donor_id, year(visit_date) AS y
    FROM visits
    WHERE donor_id IS NOT NULL AND year(visit_date) - birth_date <= 65
), followed AS (
    SELECT donor_id, min(y) AS cohort_year,
        unnest(generate_series(min(y), (SELECT max(y) FROM active))) AS y
    FROM active
    GROUP BY donor_id
)
SELECT cohort_year::INT AS cohort_year, (y - cohort_year)::INT AS years_since,
    count(*) AS cohort_size, count(active.y) AS active_donors,
    100 * count(active.y) / count(*) AS pct
FROM followed LEFT JOIN active USING (donor_id, y)
GROUP BY ALL
