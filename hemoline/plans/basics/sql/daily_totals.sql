SELECT report_date,
    coalesce(sum(blood_a), 0)::BIGINT AS blood_a,
    coalesce(sum(blood_b), 0)::BIGINT AS blood_b,
    coalesce(sum(blood_ab), 0)::BIGINT AS blood_ab,
    coalesce(sum(blood_o), 0)::BIGINT AS blood_o,
    coalesce(sum(daily), 0)::BIGINT AS daily
FROM facility_daily
WHERE report_date IS NOT NULL
GROUP BY report_date
