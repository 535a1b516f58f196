SELECT * FROM facility_daily WHERE report_date >= (SELECT max(report_date) - 49 FROM facility_daily)
