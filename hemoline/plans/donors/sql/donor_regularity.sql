WITH days AS (
    SELECT DISTINCT donor_id, visit_date
    FROM visits
    WHERE donor_id IS NOT NULL AND year(visit_date) - birth_date <= 65
)
SELECT donor_id, visit_date, (row_number() OVER history)::INT AS visit_no,
    (visit_date - lag(visit_date) OVER history)::INT AS gap_days,
    CASE WHEN visit_no = 1 THEN 'new' WHEN gap_days <= 730 THEN 'regular' ELSE 'irregular' END
        AS donor_type
FROM days
WINDOW history AS (PARTITION BY donor_id ORDER BY visit_date)
