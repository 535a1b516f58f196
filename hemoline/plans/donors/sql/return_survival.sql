WITH days AS (
    SELECT DISTINCT donor_id, visit_date
    FROM visits
    WHERE donor_id IS NOT NULL AND year(visit_date) - birth_date <= 65
), waits AS (
    SELECT year(dates[1])::INT AS cohort_year, dates[2] IS NOT NULL AS came_back,
        (coalesce(dates[2], (SELECT max(visit_date) FROM days)) - dates[1])::INT AS duration_days
    FROM (SELECT list(visit_date ORDER BY visit_date) AS dates FROM days GROUP BY donor_id)
), events AS (
    SELECT DISTINCT cohort_year, duration_days,
        count(*) OVER (PARTITION BY cohort_year ORDER BY duration_days DESC) AS at_risk,
        count(*) FILTER (came_back) OVER (PARTITION BY cohort_year, duration_days) AS returned
    FROM waits
)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY cohort_year ORDER BY duration_days)
    AS not_returned_share
FROM events
WHERE returned > 0
