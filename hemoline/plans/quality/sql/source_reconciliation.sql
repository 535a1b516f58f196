WITH activity AS (
    SELECT report_date AS activity_date, coalesce(daily, 0) AS donations FROM facility_daily
    UNION ALL BY NAME
    SELECT visit_date AS activity_date, 1 AS visit FROM visits
)
SELECT activity_date, sum(donations)::BIGINT AS reported, sum(visit)::BIGINT AS logged,
    CASE WHEN logged IS NULL THEN 'counts_only' WHEN reported IS NULL THEN 'log_only'
        ELSE 'both' END
        AS presence,
    reported - logged AS difference, logged / nullif(reported, 0) AS coverage
FROM activity
WHERE activity_date IS NOT NULL
GROUP BY activity_date
