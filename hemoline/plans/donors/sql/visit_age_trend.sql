WITH used AS (
    SELECT *, year(visit_date) - birth_date AS age
    FROM visits
    WHERE donor_id IS NOT NULL AND year(visit_date) - birth_date <= 65
), age_bands (age_band, youngest, oldest) AS (
    VALUES ('17-24', 18, 24), ('25-29', 25, 29), ('30-34', 30, 34), ('35-39', 35, 39),
        ('40-44', 40, 44), ('45-49', 45, 49), ('50-54', 50, 54), ('55-59', 55, 59),
        ('60-65', 60, 65)
), years AS (
    SELECT year(visit_date)::INT AS visit_year, count(*) AS whole
    FROM used
    WHERE age >= 18
    GROUP BY ALL
), banded AS (
    SELECT year(visit_date) AS visit_year, age_band, donor_id
    FROM used JOIN age_bands ON age BETWEEN youngest AND oldest
)
SELECT visit_year, age_band, count(donor_id) AS visits, count(DISTINCT donor_id) AS donors,
    100 * count(donor_id) / whole AS pct
FROM (SELECT * FROM years, age_bands) LEFT JOIN banded USING (visit_year, age_band)
GROUP BY visit_year, age_band, whole
