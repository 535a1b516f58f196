WITH reported AS (
    SELECT DISTINCT hospital, report_date
    FROM facility_daily SEMI JOIN facility_state USING (hospital)
), calendar AS (
    SELECT hospital, last_day,
        unnest(generate_series(min(report_date), last_day, INTERVAL 1 DAY))::DATE AS report_date
    FROM reported, (SELECT max(report_date) AS last_day FROM facility_daily)
    GROUP BY hospital, last_day
), silent AS (
    SELECT *,
        report_date - (row_number() OVER (PARTITION BY hospital ORDER BY report_date))::INT AS run
    FROM calendar ANTI JOIN reported USING (hospital, report_date)
)
SELECT hospital, min(report_date) AS gap_start, max(report_date) AS gap_end,
    count(*)::INT AS missing_days, max(report_date) = last_day AS ongoing
FROM silent
GROUP BY hospital, run, last_day
HAVING count(*) >= 14
