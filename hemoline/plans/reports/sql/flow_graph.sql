WITH flows AS (
    SELECT state, hospital, unnest(['a', 'b', 'o', 'ab']) AS blood_type,
        unnest([blood_a, blood_b, blood_o, blood_ab]) AS donations
    FROM facility_daily LEFT JOIN facility_state USING (hospital)
    WHERE report_date = (SELECT max(report_date) FROM facility_daily)
), nodes AS (
    SELECT row_number() OVER (ORDER BY depth, label NULLS LAST) - 1 AS id, level, label, depth
    FROM (
        SELECT 0 AS depth, 'state' AS level, state AS label FROM flows
        UNION SELECT 1, 'hospital', hospital FROM flows
        UNION SELECT 2, 'blood_type', blood_type FROM flows
    )
), links AS (
    SELECT 0 AS depth, state AS source, hospital AS target, donations FROM flows
    UNION ALL SELECT 1, hospital, blood_type, donations FROM flows
)
SELECT s.id AS source_id, t.id AS target_id, s.level AS source_level, s.label AS source_label,
    t.label AS target_label, coalesce(sum(donations), 0)::BIGINT AS donations
FROM links
JOIN nodes s ON s.depth = links.depth AND s.label IS NOT DISTINCT FROM source
JOIN nodes t ON t.depth = links.depth + 1 AND t.label IS NOT DISTINCT FROM target
GROUP BY ALL
