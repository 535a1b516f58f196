WITH screened AS (
    SELECT donor_id, visit_date,
        CASE WHEN donor_id IS NULL OR trim(donor_id, ' ') = '' THEN 'no_donor'
            WHEN visit_date IS NULL THEN 'no_date'
            WHEN birth_date IS NULL THEN 'no_birth_year'
            WHEN year(visit_date) - birth_date > 100 THEN 'over_100'
            WHEN year(visit_date) - birth_date > 65 THEN 'over_65'
            WHEN year(visit_date) - birth_date < 18 THEN 'under_18' END AS fault
    FROM visits
), judged AS (
    SELECT donor_id, 1 AS one, coalesce(
        fault,
        if(row_number() OVER (PARTITION BY fault, donor_id, visit_date) = 1, 'clean', 'repeat')
    ) AS verdict
    FROM screened
), verdicts AS (
    SELECT unnest(['no_donor', 'no_date', 'no_birth_year', 'over_100', 'over_65', 'under_18',
        'clean', 'repeat']) AS verdict
)
SELECT verdict, count(one) AS row_count, count(DISTINCT donor_id) AS donors
FROM verdicts LEFT JOIN judged USING (verdict)
GROUP BY verdict
