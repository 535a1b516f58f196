SELECT d.hospital, s.hospital IS NOT NULL AS listed, state, count(*) AS reports,
    min(report_date) AS first_date, max(report_date) AS last_date,
    coalesce(sum(daily), 0)::BIGINT AS total_donation
FROM facility_daily d LEFT JOIN facility_state s ON s.hospital = d.hospital
GROUP BY ALL
