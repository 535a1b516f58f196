WITH used AS (
    SELECT *, year(visit_date) - birth_date AS age
    FROM visits
    WHERE donor_id IS NOT NULL AND year(visit_date) - birth_date <= 65
), donors AS (
    SELECT donor_id, count(DISTINCT visit_date)::INT AS visit_days, max(visit_date) AS last_visit,
        (today - max(visit_date))::INT AS days_away,
        (year(today) - last(birth_date ORDER BY visit_date, birth_date))::INT AS age_now
    FROM used, (SELECT max(visit_date) AS today FROM used)
    GROUP BY donor_id, today
)
SELECT donor_id, row_number() OVER (ORDER BY visit_days DESC, days_away, donor_id) AS priority,
    visit_days, last_visit, days_away, age_now
FROM donors
WHERE visit_days >= 2 AND days_away >= 365 AND age_now BETWEEN 18 AND 65
