SELECT * EXCLUDE (donations_new, donations_regular, donations_irregular) FROM facility_daily
