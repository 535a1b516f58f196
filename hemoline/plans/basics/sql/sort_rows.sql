SELECT row_number() OVER (ORDER BY hospital, report_date, daily) - 1 AS row_pos,
    hospital, report_date, daily
FROM facility_daily
