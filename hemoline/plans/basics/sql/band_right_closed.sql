WITH eligible AS (
    SELECT *, year(visit_date) - birth_date AS age
    FROM visits
    WHERE year(visit_date) - birth_date <= 65
), age_bands (age_band, youngest, oldest) AS (
    VALUES ('17-24', 18, 24), ('25-29', 25, 29), ('30-34', 30, 34), ('35-39', 35, 39),
        ('40-44', 40, 44), ('45-49', 45, 49), ('50-54', 50, 54), ('55-59', 55, 59),
        ('60-65', 60, 65)
)
SELECT donor_id, visit_date, birth_date, age::INT AS donor_age, age_band
FROM eligible LEFT JOIN age_bands ON age BETWEEN youngest AND oldest
