SELECT row_number() OVER (ORDER BY donor_id, visit_date, birth_date) - 1 AS row_pos, *,
    (year(visit_date) - birth_date)::INT AS donor_age
FROM visits
