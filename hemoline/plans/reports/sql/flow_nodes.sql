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
)
SELECT id, level, label FROM nodes
