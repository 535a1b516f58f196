SELECT state, blood_type, coalesce(sum(n), 0)::BIGINT AS donations
FROM (
    SELECT state, unnest(['a', 'b', 'o', 'ab']) AS blood_type,
        unnest([blood_a, blood_b, blood_o, blood_ab]) AS n
    FROM facility_daily JOIN facility_state USING (hospital)
    WHERE state IS NOT NULL
)
GROUP BY ALL
