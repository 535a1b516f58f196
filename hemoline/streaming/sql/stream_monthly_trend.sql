WITH accepted AS (
    SELECT DISTINCT u.*, landed_at
    FROM facility_updates u JOIN deliveries USING (delivery_id)
    WHERE http_status = 200 AND report_date IS NOT NULL AND hospital IS NOT NULL
), newest AS (
    SELECT * FROM accepted
    QUALIFY update_id = max(update_id) OVER (PARTITION BY report_date, hospital)
), merged AS (
    SELECT * FROM newest
    UNION ALL BY NAME
    SELECT * FROM facility_daily ANTI JOIN newest USING (report_date, hospital)
), months AS (
    SELECT last_day(unnest(generate_series(
        greatest(date_trunc('month', min(report_date)),
            date_trunc('month', max(report_date)) - INTERVAL 14 MONTH),
        date_trunc('month', max(report_date)), INTERVAL 1 MONTH
    ))) AS month_end
    FROM merged
), trend AS (
    SELECT month_end,
        coalesce(sum(blood_a), 0) / nullif(count(DISTINCT report_date), 0) AS blood_a,
        coalesce(sum(blood_b), 0) / nullif(count(DISTINCT report_date), 0) AS blood_b,
        coalesce(sum(blood_ab), 0) / nullif(count(DISTINCT report_date), 0) AS blood_ab,
        coalesce(sum(blood_o), 0) / nullif(count(DISTINCT report_date), 0) AS blood_o,
        coalesce(sum(daily), 0) / nullif(count(DISTINCT report_date), 0) AS daily
    FROM months LEFT JOIN merged ON last_day(report_date) = month_end
    GROUP BY month_end
)
SELECT * FROM trend
