SELECT hospital, blood_type, coalesce(sum(n), 0)::BIGINT AS donations
FROM (
    SELECT hospital, unnest(['a', 'b', 'o', 'ab']) AS blood_type,
        unnest([blood_a, blood_b, blood_o, blood_ab]) AS n
    FROM facility_daily
    WHERE hospital IS NOT NULL
)
GROUP BY ALL
