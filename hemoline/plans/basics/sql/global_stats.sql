WITH days AS (
    SELECT coalesce(sum(daily), 0)::BIGINT AS n
    FROM facility_daily
    WHERE report_date IS NOT NULL
    GROUP BY report_date
)
SELECT min(n) AS lowest, max(n) AS highest, coalesce(sum(n), 0)::BIGINT AS total FROM days
