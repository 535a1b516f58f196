WITH donors AS (
    SELECT max(year(visit_date) - birth_date) AS age, count(*) AS n
    FROM visits
    WHERE donor_id IS NOT NULL AND year(visit_date) - birth_date <= 65
    GROUP BY donor_id
), age_bands (age_band, youngest, oldest) AS (
    VALUES ('17-24', 18, 24), ('25-29', 25, 29), ('30-34', 30, 34), ('35-39', 35, 39),
        ('40-44', 40, 44), ('45-49', 45, 49), ('50-54', 50, 54), ('55-59', 55, 59),
        ('60-65', 60, 65)
)
SELECT age_band, count(*) FILTER (n = 1) AS new_donor,
    count(*) FILTER (n IN (2, 3)) AS donations_2_3,
    count(*) FILTER (n IN (4, 5, 6)) AS donations_4_7, count(*) FILTER (n >= 7) AS donations_8_plus
FROM age_bands LEFT JOIN donors ON age BETWEEN youngest AND oldest
GROUP BY age_band
