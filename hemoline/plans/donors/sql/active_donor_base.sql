WITH used AS (
    SELECT *, year(visit_date) - birth_date AS age
    FROM visits
    WHERE donor_id IS NOT NULL AND year(visit_date) - birth_date <= 65
), months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(visit_date)), date_trunc('month', max(visit_date)), INTERVAL 1 MONTH
    ))) AS month_end
    FROM used
)
SELECT month_end,
    count(DISTINCT donor_id) FILTER (date_diff('month', visit_date, month_end) = 0) AS month_donors,
    count(DISTINCT donor_id) FILTER (date_diff('month', visit_date, month_end) < 12)
        AS active_donors,
    count(DISTINCT donor_id) AS ever_donors
FROM months JOIN used ON visit_date <= month_end
GROUP BY month_end
