WITH days AS (
    SELECT hospital, report_date, sum(daily)::BIGINT AS day_total
    FROM facility_daily
    WHERE hospital IS NOT NULL AND report_date IS NOT NULL AND daily IS NOT NULL
    GROUP BY ALL
), levels AS (
    SELECT *, median(day_total) OVER same_weekday AS usual
    FROM days
    WINDOW same_weekday AS (PARTITION BY hospital, isodow(report_date))
    QUALIFY count(*) OVER same_weekday >= 8
)
SELECT *,
    median(abs(day_total - usual)) OVER (PARTITION BY hospital, isodow(report_date)) AS spread,
    (day_total - usual) / greatest(spread, 1) AS score
FROM levels
QUALIFY abs(score) > 6
