UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM facility_daily)
ON COLUMNS(*) INTO NAME column_name VALUE null_count
