SELECT DISTINCT hospital FROM facility_daily
