WITH named AS (
    SELECT *, translate(trim(donor_id, ' '), 'abcdefghijklmnopqrstuvwxyz',
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS form
    FROM visits
    WHERE visit_date IS NOT NULL AND form NOT IN ('', '00000000')
), years AS (
    SELECT form, birth_date AS born
    FROM named
    WHERE year(visit_date) - birth_date BETWEEN 18 AND 65
    GROUP BY form, birth_date
    QUALIFY row_number() OVER (PARTITION BY form ORDER BY count(*) DESC, birth_date) = 1
)
SELECT form AS donor_id, visit_date, born AS birth_date,
    (year(visit_date) - born)::INT AS donor_age, count(*) AS source_rows,
    count(*) FILTER (named.donor_id <> form OR named.birth_date IS DISTINCT FROM born)
        AS repaired_rows
FROM named JOIN years USING (form)
WHERE year(visit_date) - born BETWEEN 18 AND 65
GROUP BY form, visit_date, born
