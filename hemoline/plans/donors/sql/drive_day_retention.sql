WITH used AS (
    SELECT * FROM visits WHERE donor_id IS NOT NULL AND year(visit_date) - birth_date <= 65
), days AS (
    SELECT visit_date, count(*) AS visits,
        visits > 2 * median(visits) OVER (PARTITION BY last_day(visit_date)) AS drive
    FROM used
    GROUP BY visit_date
), recruits AS (
    SELECT first_day, bool_or(visit_date - first_day BETWEEN 1 AND 365) AS came_back
    FROM (SELECT *, min(visit_date) OVER (PARTITION BY donor_id) AS first_day FROM used)
    GROUP BY donor_id, first_day
), intakes AS (
    SELECT first_day AS visit_date, count(*) AS newcomers, count(*) FILTER (came_back) AS back
    FROM recruits
    GROUP BY first_day
)
SELECT year(visit_date)::INT AS visit_year, drive, count(*) AS dates, sum(visits)::BIGINT AS visits,
    coalesce(sum(newcomers), 0)::BIGINT AS recruited, coalesce(sum(back), 0)::BIGINT AS returned,
    100 * returned / nullif(recruited, 0) AS returned_pct
FROM days LEFT JOIN intakes USING (visit_date)
WHERE visit_date <= (SELECT max(visit_date) - 365 FROM used)
GROUP BY visit_year, drive
