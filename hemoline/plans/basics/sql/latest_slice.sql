SELECT *, (year(visit_date) - birth_date)::INT AS donor_age
FROM visits
WHERE year(visit_date) - birth_date <= 65
QUALIFY visit_date = max(visit_date) OVER ()
