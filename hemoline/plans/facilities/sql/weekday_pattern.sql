WITH located AS (
    SELECT *
    FROM facility_daily JOIN facility_state USING (hospital)
    WHERE report_date IS NOT NULL AND state IS NOT NULL
), days AS (
    SELECT state, isodow(report_date) AS day_no, coalesce(sum(daily), 0)::DOUBLE AS total
    FROM located
    GROUP BY state, report_date
), week AS (
    SELECT state, avg(total) AS overall, unnest([1, 2, 3, 4, 5, 6, 7]) AS day_no
    FROM days
    GROUP BY state
)
SELECT state, day_no, count(total) AS dates, avg(total) AS mean_total,
    median(total) AS median_total, avg(total) / nullif(overall, 0) AS weekday_index
FROM week LEFT JOIN days USING (state, day_no)
GROUP BY state, day_no, overall
