WITH eligible AS (
    SELECT *, year(visit_date) - birth_date AS age
    FROM visits
    WHERE year(visit_date) - birth_date <= 65
), frequency AS (
    SELECT donor_id, count(*) AS n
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
SELECT donor_id, visit_date, age::INT AS donor_age, n AS donations_count, frequency_band, age_band
FROM eligible
LEFT JOIN frequency USING (donor_id)
LEFT JOIN frequency_bands ON n BETWEEN fewest AND most
LEFT JOIN age_bands ON age BETWEEN youngest AND oldest
WHERE visit_date = (SELECT max(visit_date) FROM eligible)
