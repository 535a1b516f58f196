SELECT donor_id, count(*) AS donation_count
FROM visits
WHERE donor_id IS NOT NULL AND year(visit_date) - birth_date <= 65
GROUP BY donor_id
