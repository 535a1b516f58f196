SELECT state, count(*) AS reports, coalesce(sum(daily), 0)::BIGINT AS total_donation
FROM facility_daily JOIN facility_state USING (hospital)
WHERE state IS NOT NULL AND report_date >= (SELECT max(report_date) - 49 FROM facility_daily)
GROUP BY state
