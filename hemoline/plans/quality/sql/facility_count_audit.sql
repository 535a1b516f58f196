SELECT hospital, count(*) AS reports, count(*) - count(report_date) AS undated,
    count(report_date) - count(DISTINCT report_date) AS surplus,
    count(*) - count(daily + blood_a + blood_b + blood_o + blood_ab) AS incomplete,
    count(*) FILTER (
        daily < 0 OR blood_a < 0 OR blood_b < 0 OR blood_o < 0 OR blood_ab < 0
        OR donations_new < 0 OR donations_regular < 0 OR donations_irregular < 0
    ) AS negative,
    count(*) FILTER (daily <> blood_a + blood_b + blood_o + blood_ab) AS blood_mismatch,
    count(*) FILTER (daily <> donations_new + donations_regular + donations_irregular)
        AS type_mismatch
FROM facility_daily
GROUP BY hospital
