WITH stock AS (
    SELECT hospital, as_of, as_of - report_date AS age, unnest(['a', 'b', 'o', 'ab']) AS blood_type,
        unnest([blood_a, blood_b, blood_o, blood_ab]) AS n
    FROM facility_daily, (SELECT max(report_date) AS as_of FROM facility_daily)
    WHERE hospital IS NOT NULL AND as_of - report_date <= 49
)
SELECT hospital, blood_type, as_of, coalesce(sum(n) FILTER (age <= 21), 0)::BIGINT AS fresh,
    coalesce(sum(n) FILTER (age >= 22), 0)::BIGINT AS ageing,
    coalesce(sum(n) FILTER (age >= 43), 0)::BIGINT AS expiring
FROM stock
GROUP BY ALL
