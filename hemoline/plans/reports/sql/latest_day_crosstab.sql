WITH eligible AS (
    SELECT *, year(visit_date) - birth_date AS age
    FROM visits
    WHERE year(visit_date) - birth_date <= 65
), age_bands (age_band, youngest, oldest) AS (
    VALUES ('17-24', 18, 24), ('25-29', 25, 29), ('30-34', 30, 34), ('35-39', 35, 39),
        ('40-44', 40, 44), ('45-49', 45, 49), ('50-54', 50, 54), ('55-59', 55, 59),
        ('60-65', 60, 65)
), latest AS (
    SELECT max(visit_date) AS day FROM eligible
), came AS (
    SELECT age, count(*) OVER (PARTITION BY donor_id) AS n
    FROM eligible, latest
    WHERE donor_id IS NOT NULL
    QUALIFY visit_date = day
)
SELECT age_band AS donor_age_group, day AS visit_date, strftime(day, '%d-%m-%Y') AS date_label,
    count(*) FILTER (n = 1) AS new_donor, count(*) FILTER (n IN (2, 3)) AS donations_2_3,
    count(*) FILTER (n IN (4, 5, 6)) AS donations_4_7, count(*) FILTER (n >= 7) AS donations_8_plus
FROM latest, age_bands LEFT JOIN came ON age BETWEEN youngest AND oldest
GROUP BY age_band, day
