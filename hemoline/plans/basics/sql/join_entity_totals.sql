SELECT *, (year(visit_date) - birth_date)::INT AS donor_age,
    nullif(count(donor_id) OVER (PARTITION BY donor_id), 0) AS donation_count
FROM visits
WHERE year(visit_date) - birth_date <= 65
