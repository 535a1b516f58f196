SELECT donor_id, count(*) AS visits FROM visits WHERE donor_id IS NOT NULL GROUP BY donor_id
