WITH regions AS (
    SELECT feature_pos, geometry, if(feature_pos = 0, 'Velmora', name) AS state,
        CASE WHEN state = 'Velmora' THEN 'capital'
            WHEN state IN ('Ossuvane', 'Tirrowen') THEN 'islands' ELSE 'main' END AS panel
    FROM state_shapes
    WHERE feature_pos NOT IN (1, 10)
), totals AS (
    SELECT state, count(*) AS reports, coalesce(sum(daily), 0)::BIGINT AS total_donation
    FROM facility_daily JOIN facility_state USING (hospital)
    WHERE state IS NOT NULL AND report_date >= (SELECT max(report_date) - 49 FROM facility_daily)
    GROUP BY state
), frames AS (
    SELECT panel, min(p[1]) AS min_x, min(p[2]) AS min_y, max(p[1]) AS max_x, max(p[2]) AS max_y
    FROM (SELECT panel, unnest(flatten(flatten(geometry))) AS p FROM regions)
    GROUP BY panel
)
SELECT panel, count(*) AS shapes, min_x, min_y, max_x, max_y,
    coalesce(sum(total_donation), 0)::BIGINT AS total_donation
FROM regions LEFT JOIN totals USING (state) LEFT JOIN frames USING (panel)
GROUP BY ALL
