WITH accepted AS (
    SELECT v.*
    FROM visit_deliveries v JOIN deliveries USING (delivery_id)
    WHERE http_status = 200 AND visit_date IS NOT NULL
), frequency_bands (frequency_band, fewest, most) AS (
    VALUES ('New Donor', 1, 1), ('2-3 Donations', 2, 3), ('4-7 Donations', 4, 6),
        ('8+ Donations', 7, 1e18)
), days AS (
    SELECT donor_id, visit_date, bool_or(delivery_id IS NULL) AS logged,
        bool_or(delivery_id IS NOT NULL) AS streamed
    FROM (SELECT * FROM accepted UNION ALL BY NAME SELECT * FROM visits)
    WHERE donor_id IS NOT NULL AND year(visit_date) - birth_date <= 65
    GROUP BY ALL
), donors AS (
    SELECT donor_id, count(*)::INT AS visit_days, (count(*) FILTER (NOT logged))::INT AS added_days,
        max(visit_date) AS last_visit
    FROM days
    GROUP BY donor_id
    HAVING bool_or(streamed)
)
SELECT donors.*, frequency_band
FROM donors JOIN frequency_bands ON visit_days BETWEEN fewest AND most
