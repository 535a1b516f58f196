SELECT report_date, hospital, state, unnest(['a', 'b', 'o', 'ab']) AS blood_type,
    unnest([blood_a, blood_b, blood_o, blood_ab]) AS donations
FROM facility_daily LEFT JOIN facility_state USING (hospital)
