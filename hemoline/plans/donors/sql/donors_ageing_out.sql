WITH used AS (
    SELECT *, year(visit_date) - birth_date AS age
    FROM visits
    WHERE donor_id IS NOT NULL AND year(visit_date) - birth_date <= 65
), recent AS (
    SELECT max(birth_date)::BIGINT + 66 AS exit_year, count(*) AS n
    FROM used
    WHERE visit_date >= (SELECT max(visit_date) - 730 FROM used)
    GROUP BY donor_id
), years AS (
    SELECT unnest(generate_series(year(max(visit_date)) + 1, year(max(visit_date)) + 10))
        AS exit_year
    FROM used
)
SELECT exit_year::INT AS exit_year, count(n) AS donors,
    coalesce(sum(n), 0)::BIGINT AS recent_visits,
    100 * sum(coalesce(sum(n), 0)) OVER (ORDER BY exit_year) / (SELECT sum(n) FROM recent)
        AS cumulative_pct
FROM years LEFT JOIN recent USING (exit_year)
GROUP BY exit_year
