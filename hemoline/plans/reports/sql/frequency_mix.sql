WITH frequency AS (
    SELECT donor_id, count(*) AS n
    FROM visits
    WHERE donor_id IS NOT NULL AND year(visit_date) - birth_date <= 65
    GROUP BY donor_id
), segments (ring, segment, fewest, most) AS (
    VALUES ('inner', 'Repeater', 2, 1e18), ('inner', 'One Time', 1, 1), ('outer', '1', 1, 1),
        ('outer', '2-3', 2, 3), ('outer', '4-7', 4, 6), ('outer', '8+', 7, 1e18)
), sizes AS (
    SELECT ring, segment, count(n) AS donors
    FROM segments LEFT JOIN frequency ON n BETWEEN fewest AND most
    GROUP BY ring, segment
)
SELECT *, printf('%.2f', donors / nullif((SELECT count(*) FROM frequency), 0) * 100)::DOUBLE AS pct
FROM sizes
