WITH best AS (
    SELECT donor_id, birth_date AS best_birth_year
    FROM visits
    WHERE year(visit_date) - birth_date BETWEEN 18 AND 65
    GROUP BY donor_id, birth_date
    QUALIFY row_number() OVER (PARTITION BY donor_id ORDER BY count(*) DESC, birth_date) = 1
)
SELECT donor_id, count(DISTINCT birth_date)::INT AS birth_years, best_birth_year,
    sum((birth_date <> best_birth_year)::INT)::BIGINT AS rows_to_fix
FROM visits LEFT JOIN best USING (donor_id)
WHERE donor_id IS NOT NULL
GROUP BY donor_id, best_birth_year
HAVING birth_years > 1
