WITH months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(report_date)),
        date_trunc('month', max(report_date)), INTERVAL 1 MONTH
    ))) AS month_end
    FROM facility_daily
), trend AS (
    SELECT month_end,
        coalesce(sum(blood_a), 0) / nullif(count(DISTINCT report_date), 0) AS blood_a,
        coalesce(sum(blood_b), 0) / nullif(count(DISTINCT report_date), 0) AS blood_b,
        coalesce(sum(blood_ab), 0) / nullif(count(DISTINCT report_date), 0) AS blood_ab,
        coalesce(sum(blood_o), 0) / nullif(count(DISTINCT report_date), 0) AS blood_o,
        coalesce(sum(daily), 0) / nullif(count(DISTINCT report_date), 0) AS daily
    FROM months LEFT JOIN facility_daily ON last_day(report_date) = month_end
    GROUP BY month_end
)
SELECT * FROM trend
