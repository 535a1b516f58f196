WITH accepted AS (
    SELECT DISTINCT u.*, landed_at
    FROM facility_updates u JOIN deliveries USING (delivery_id)
    WHERE http_status = 200 AND report_date IS NOT NULL AND hospital IS NOT NULL
), steps AS (
    SELECT *,
        report_date - lag(report_date) OVER (PARTITION BY hospital ORDER BY report_date) AS gap
    FROM (SELECT DISTINCT hospital, report_date FROM accepted)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 14) OVER (PARTITION BY hospital ORDER BY report_date) AS spell
    FROM steps
)
SELECT hospital, min(report_date) AS first_date, max(report_date) AS last_date,
    count(*)::INT AS report_days,
    (SELECT max(report_date) FROM accepted) - max(report_date) > 14 AS ended
FROM numbered
GROUP BY hospital, spell
