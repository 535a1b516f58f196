WITH frequency AS (
    SELECT donor_id, count(*) AS n
    FROM visits
    WHERE donor_id IS NOT NULL AND year(visit_date) - birth_date <= 65
    GROUP BY donor_id
), frequency_bands (frequency_band, fewest, most) AS (
    VALUES ('New Donor', 1, 1), ('2-3 Donations', 2, 3), ('4-7 Donations', 4, 6),
        ('8+ Donations', 7, 1e18)
)
SELECT donor_id, n AS donation_count, frequency_band
FROM frequency JOIN frequency_bands ON n BETWEEN fewest AND most
