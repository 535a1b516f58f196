WITH located AS (
    SELECT *
    FROM facility_daily JOIN facility_state USING (hospital)
    WHERE report_date IS NOT NULL AND state IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE
        AS window_end
    FROM located
), days AS (
    SELECT state, report_date, sum(daily) AS daily FROM located GROUP BY ALL
), totals AS (
    SELECT g.state, window_end, coalesce(sum(daily), 0)::BIGINT AS total_donation
    FROM (SELECT * FROM (SELECT DISTINCT state FROM days), calendar) g
    LEFT JOIN days ON days.state = g.state AND report_date BETWEEN window_end - 49 AND window_end
    GROUP BY ALL
)
SELECT *,
    100 * total_donation / nullif(sum(total_donation) OVER (PARTITION BY window_end), 0) AS pct,
    (rank() OVER (PARTITION BY window_end ORDER BY total_donation DESC))::INT AS state_rank
FROM totals
