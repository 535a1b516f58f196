SELECT hospital, max(report_date) - 49 AS window_start, max(report_date) AS window_end
FROM facility_daily
GROUP BY hospital
