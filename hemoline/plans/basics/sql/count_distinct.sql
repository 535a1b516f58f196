SELECT count(DISTINCT donor_id) AS donors FROM visits
