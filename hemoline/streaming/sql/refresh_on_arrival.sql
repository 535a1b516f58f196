WITH accepted AS (
    SELECT v.*
    FROM visit_deliveries v JOIN deliveries USING (delivery_id)
    WHERE http_status = 200 AND visit_date IS NOT NULL
), merged AS (
    SELECT * FROM accepted QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY visit_date)
    UNION ALL BY NAME
    SELECT * FROM visits ANTI JOIN accepted USING (visit_date)
), eligible AS (
    SELECT *, year(visit_date) - birth_date AS age
    FROM merged
    WHERE year(visit_date) - birth_date <= 65
), age_bands (age_band, youngest, oldest) AS (
    VALUES ('17-24', 18, 24), ('25-29', 25, 29), ('30-34', 30, 34), ('35-39', 35, 39),
        ('40-44', 40, 44), ('45-49', 45, 49), ('50-54', 50, 54), ('55-59', 55, 59),
        ('60-65', 60, 65)
), frequency_bands (frequency_band, fewest, most) AS (
    VALUES ('New Donor', 1, 1), ('2-3 Donations', 2, 3), ('4-7 Donations', 4, 6),
        ('8+ Donations', 7, 1e18)
), came AS (
    SELECT age, count(*) OVER (PARTITION BY donor_id) AS n
    FROM eligible
    WHERE donor_id IS NOT NULL
    QUALIFY visit_date = (SELECT max(visit_date) FROM eligible)
)
SELECT age_band, frequency_band, (SELECT max(visit_date) FROM eligible) AS visit_date,
    count(n) AS visits
FROM (SELECT * FROM age_bands, frequency_bands)
LEFT JOIN came ON age BETWEEN youngest AND oldest AND n BETWEEN fewest AND most
GROUP BY age_band, frequency_band
