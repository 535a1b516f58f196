WITH reported AS (
    SELECT DISTINCT hospital, report_date
    FROM facility_daily
    WHERE hospital IS NOT NULL AND report_date IS NOT NULL
), due AS (
    SELECT hospital, report_date + 7 AS report_date FROM reported
)
SELECT report_date, count(reported.hospital) AS reporting, count(due.hospital) AS expected,
    count(*) - count(reported.hospital) AS missing,
    100 * missing / nullif(expected, 0) AS missing_pct
FROM reported FULL JOIN due USING (hospital, report_date)
WHERE report_date <= (SELECT max(report_date) FROM facility_daily)
GROUP BY report_date
