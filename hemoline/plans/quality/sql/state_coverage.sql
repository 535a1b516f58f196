WITH shown AS (
    SELECT if(feature_pos = 0, 'Velmora', name) AS state
    FROM state_shapes
    WHERE feature_pos NOT IN (1, 10)
), states AS (
    SELECT state, bool_or(drawn) AS has_shape
    FROM (SELECT state, true AS drawn FROM shown UNION SELECT state, false FROM facility_state)
    WHERE state IS NOT NULL
    GROUP BY state
)
SELECT state, has_shape, count(DISTINCT s.hospital) AS listed_hospitals,
    count(DISTINCT d.hospital) AS reporting_hospitals,
    coalesce(sum(daily), 0)::BIGINT AS total_donation, max(report_date) AS last_report
FROM states
LEFT JOIN facility_state s USING (state)
LEFT JOIN facility_daily d ON d.hospital = s.hospital
GROUP BY ALL
