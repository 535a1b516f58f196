WITH located AS (
    SELECT *
    FROM facility_daily JOIN facility_state USING (hospital)
    WHERE report_date IS NOT NULL AND state IS NOT NULL
), measures AS (
    SELECT state, report_date,
        date_diff('month', report_date, (SELECT max(report_date) FROM facility_daily)) AS back,
        unnest(['daily', 'blood_a', 'blood_b', 'blood_o', 'blood_ab']) AS measure,
        unnest([daily, blood_a, blood_b, blood_o, blood_ab]) AS n
    FROM located
)
SELECT state, measure,
    sum(coalesce(n, 0)) FILTER (back = 0) / count(DISTINCT report_date) FILTER (back = 0)
        AS current_mean,
    sum(coalesce(n, 0)) FILTER (back = 1) / count(DISTINCT report_date) FILTER (back = 1)
        AS previous_mean,
    current_mean - previous_mean AS delta, 100 * delta / nullif(previous_mean, 0) AS delta_pct
FROM measures
WHERE back <= 1
GROUP BY state, measure
