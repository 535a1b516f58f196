WITH located AS (
    SELECT *
    FROM facility_daily JOIN facility_state USING (hospital)
    WHERE report_date IS NOT NULL AND state IS NOT NULL
), months AS (
    SELECT state, last_day(unnest(generate_series(
        date_trunc('month', min(report_date)), date_trunc('month', max(report_date)),
        INTERVAL 1 MONTH
    ))) AS month_end
    FROM located
    GROUP BY state
), series AS (
    SELECT m.state, month_end, count(DISTINCT report_date)::INT AS reporting_days,
        coalesce(sum(daily), 0)::BIGINT AS total_donation,
        total_donation / nullif(reporting_days, 0) AS mean_daily
    FROM months m LEFT JOIN located l ON l.state = m.state AND last_day(report_date) = month_end
    GROUP BY m.state, month_end
)
SELECT s.*, ago.mean_daily AS year_ago_mean,
    100 * (s.mean_daily - ago.mean_daily) / nullif(ago.mean_daily, 0) AS yoy_pct
FROM series s
LEFT JOIN series ago ON ago.state = s.state AND date_diff('month', ago.month_end, s.month_end) = 12
