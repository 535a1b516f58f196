SELECT donor_id, visit_date, birth_date AS birth_year FROM visits
