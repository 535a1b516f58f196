WITH donors AS (
    SELECT max(year(visit_date) - birth_date) AS age, count(*) AS n
    FROM visits
    WHERE donor_id IS NOT NULL AND year(visit_date) - birth_date <= 65
    GROUP BY donor_id
), age_bands (age_band, youngest, oldest) AS (
    VALUES ('17-24', 18, 24), ('25-29', 25, 29), ('30-34', 30, 34), ('35-39', 35, 39),
        ('40-44', 40, 44), ('45-49', 45, 49), ('50-54', 50, 54), ('55-59', 55, 59),
        ('60-65', 60, 65)
), frequency_bands (frequency_band, fewest, most) AS (
    VALUES ('New Donor', 1, 1), ('2-3 Donations', 2, 3), ('4-7 Donations', 4, 6),
        ('8+ Donations', 7, 1e18)
)
SELECT age_band, frequency_band, count(n) AS donors
FROM (SELECT * FROM age_bands, frequency_bands)
LEFT JOIN donors ON age BETWEEN youngest AND oldest AND n BETWEEN fewest AND most
GROUP BY ALL
