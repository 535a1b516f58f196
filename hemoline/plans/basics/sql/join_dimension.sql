WITH totals AS (
    SELECT state, coalesce(sum(daily), 0)::BIGINT AS total_donation
    FROM facility_daily JOIN facility_state USING (hospital)
    GROUP BY state
)
SELECT feature_pos, state, total_donation
FROM (SELECT feature_pos, if(feature_pos = 0, 'Velmora', name) AS state FROM state_shapes)
LEFT JOIN totals USING (state)
WHERE feature_pos NOT IN (1, 10)
