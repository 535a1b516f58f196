SELECT d.*, state FROM facility_daily d LEFT JOIN facility_state USING (hospital)
