WITH recent AS (
    SELECT state, unnest(['a', 'b', 'o', 'ab']) AS blood_type,
        unnest([blood_a, blood_b, blood_o, blood_ab]) AS n
    FROM facility_daily JOIN facility_state USING (hospital)
    WHERE state IS NOT NULL AND report_date >= (SELECT max(report_date) - 49 FROM facility_daily)
)
SELECT state, blood_type, coalesce(sum(n), 0)::BIGINT AS donations,
    100 * donations / nullif(sum(donations) OVER (PARTITION BY state), 0) AS pct,
    100 * sum(donations) OVER (PARTITION BY blood_type) / nullif(sum(donations) OVER (), 0)
        AS overall_pct,
    donations - sum(donations) OVER (PARTITION BY state) * overall_pct / 100 AS surplus
FROM recent
GROUP BY state, blood_type
