WITH spellings AS (
    SELECT donor_id, count(*) AS visits,
        translate(trim(donor_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS form
    FROM visits
    GROUP BY donor_id
)
SELECT donor_id, first(donor_id) OVER commonest AS main_id, visits,
    first(visits) OVER commonest AS main_visits
FROM spellings
WHERE form <> ''
WINDOW commonest AS (PARTITION BY form ORDER BY visits DESC, donor_id)
QUALIFY donor_id <> main_id
