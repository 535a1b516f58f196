WITH donors AS (
    SELECT max(visit_date) AS last_visit, count(*) AS n
    FROM visits
    WHERE donor_id IS NOT NULL AND year(visit_date) - birth_date <= 65
    GROUP BY donor_id
), cells AS (
    SELECT (SELECT max(last_visit) FROM donors) + 1 + 7 * week::INT AS week_start, bands.*
    FROM range(8) AS weeks (week), (
        VALUES ('New Donor', 1, 1), ('2-3 Donations', 2, 3), ('4-7 Donations', 4, 6),
            ('8+ Donations', 7, 1e18)
    ) AS bands (frequency_band, fewest, most)
)
SELECT week_start, frequency_band, count(n) AS donors
FROM cells LEFT JOIN donors
    ON last_visit + 56 BETWEEN week_start AND week_start + 6 AND n BETWEEN fewest AND most
WHERE week_start IS NOT NULL
GROUP BY ALL
