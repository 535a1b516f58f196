SELECT donor_id, visit_date, birth_date FROM visits
