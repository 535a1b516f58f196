WITH runs AS (
    SELECT DISTINCT landed_at::DATE AS run_date FROM deliveries
), seen AS (
    SELECT run_date, delivery_id
    FROM runs JOIN deliveries ON http_status = 200 AND landed_at < run_date + INTERVAL 16 HOUR
), winners AS (
    SELECT run_date, visit_date, max(delivery_id) AS delivery_id
    FROM seen JOIN visit_deliveries USING (delivery_id)
    WHERE visit_date IS NOT NULL
    GROUP BY ALL
), eligible AS (
    FROM (
        SELECT run_date, donor_id, visit_date, birth_date
        FROM (FROM runs, visits) ANTI JOIN winners USING (run_date, visit_date)
        UNION ALL
        SELECT run_date, donor_id, visit_date, birth_date
        FROM winners JOIN visit_deliveries USING (visit_date, delivery_id)
    )
    WHERE year(visit_date) - birth_date <= 65
), latest_days AS (
    SELECT run_date, max(visit_date) AS visit_date, arg_max(n, visit_date) AS day_visits
    FROM (SELECT run_date, visit_date, count(*) AS n FROM eligible GROUP BY ALL)
    GROUP BY run_date
), donors AS (
    SELECT run_date, count(*) FILTER (n = 1) AS one_time, count(*) FILTER (n > 1) AS repeaters
    FROM (SELECT run_date, donor_id, count(donor_id) AS n FROM eligible GROUP BY ALL)
    GROUP BY run_date
), updated AS (
    SELECT run_date, report_date, hospital, daily
    FROM seen JOIN facility_updates USING (delivery_id)
    WHERE report_date IS NOT NULL AND hospital IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY run_date, report_date, hospital ORDER BY update_id DESC) = 1
), counts AS (
    SELECT *, max(report_date) OVER (PARTITION BY run_date) AS window_end
    FROM (
        SELECT run_date, report_date, hospital, daily
        FROM (FROM runs, facility_daily) ANTI JOIN updated USING (run_date, report_date, hospital)
        UNION ALL
        FROM updated
    )
), windows AS (
    SELECT run_date, window_end,
        sum(daily) FILTER (report_date >= window_end - 49 AND state IS NOT NULL) AS window_total
    FROM counts LEFT JOIN facility_state USING (hospital)
    GROUP BY ALL
)
SELECT run_date, window_end, coalesce(window_total, 0)::BIGINT AS window_total, visit_date,
    coalesce(day_visits, 0) AS day_visits, coalesce(one_time, 0) AS one_time,
    coalesce(repeaters, 0) AS repeaters
FROM runs LEFT JOIN windows USING (run_date) LEFT JOIN latest_days USING (run_date)
    LEFT JOIN donors USING (run_date)
