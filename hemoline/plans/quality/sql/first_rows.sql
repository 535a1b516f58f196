SELECT (row_number() OVER (ORDER BY visit_date, donor_id, birth_date) - 1)::INT AS row_pos, *
FROM visits
QUALIFY row_pos < 5
