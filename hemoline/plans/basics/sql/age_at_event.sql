SELECT *, (year(visit_date) - birth_date)::INT AS donor_age FROM visits
