WITH used AS (
    SELECT *, year(visit_date) - birth_date AS age
    FROM visits
    WHERE donor_id IS NOT NULL AND year(visit_date) - birth_date <= 65
), months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(visit_date)), date_trunc('month', max(visit_date)), INTERVAL 1 MONTH
    ))) AS month_end
    FROM used
), so_far AS (
    SELECT month_end, count(*) AS n
    FROM months JOIN used ON visit_date <= month_end
    GROUP BY month_end, donor_id
)
SELECT month_end, count(*) FILTER (n = 1) AS one_time, count(*) FILTER (n IN (2, 3)) AS donors_2_3,
    count(*) FILTER (n IN (4, 5, 6)) AS donors_4_7, count(*) FILTER (n >= 7) AS donors_8_plus,
    100 * count(*) FILTER (n > 1) / count(*) AS repeater_pct
FROM so_far
GROUP BY month_end
