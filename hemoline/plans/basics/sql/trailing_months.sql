WITH eligible AS (
    SELECT *, year(visit_date) - birth_date AS age
    FROM visits
    WHERE year(visit_date) - birth_date <= 65
), months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(visit_date)), date_trunc('month', max(visit_date)), INTERVAL 1 MONTH
    ))) AS month_end
    FROM eligible
)
SELECT month_end, count(visit_date) / nullif(count(DISTINCT visit_date), 0) AS visits
FROM months LEFT JOIN eligible ON last_day(visit_date) = month_end
GROUP BY month_end
QUALIFY row_number() OVER (ORDER BY month_end DESC) <= 15
