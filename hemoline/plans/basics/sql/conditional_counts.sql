WITH frequency AS (
    SELECT donor_id, count(*) AS n
    FROM visits
    WHERE donor_id IS NOT NULL AND year(visit_date) - birth_date <= 65
    GROUP BY donor_id
)
SELECT count(*) FILTER (n = 1) AS new_donor, count(*) FILTER (n IN (2, 3)) AS donations_2_3,
    count(*) FILTER (n IN (4, 5, 6)) AS donations_4_7, count(*) FILTER (n >= 7) AS donations_8_plus
FROM frequency
