SELECT report_date, hospital,
    unnest(['donations_new', 'donations_regular', 'donations_irregular']) AS measure,
    unnest([donations_new, donations_regular, donations_irregular]) AS donations
FROM facility_daily
