SELECT row_number() OVER (ORDER BY min(visit_date), donor_id) - 1 AS donor_no, donor_id,
    min(visit_date) AS first_visit
FROM visits
WHERE donor_id IS NOT NULL AND year(visit_date) - birth_date <= 65
GROUP BY donor_id
