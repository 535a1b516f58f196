SELECT (row_number() OVER in_order - 1 - greatest(count(*) OVER () - 5, 0))::INT AS row_pos,
    report_date, hospital, daily, blood_a, blood_b, blood_o, blood_ab
FROM facility_daily
WHERE report_date IS NOT NULL
WINDOW in_order AS (ORDER BY report_date, hospital, daily, blood_a, blood_b, blood_o, blood_ab)
QUALIFY row_pos >= 0
