SELECT report_date, hospital, blood_a, blood_b, blood_o, blood_ab FROM facility_daily
