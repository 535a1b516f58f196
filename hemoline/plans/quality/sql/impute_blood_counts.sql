WITH weights AS (
    SELECT hospital, [sum(blood_a), sum(blood_b), sum(blood_o), sum(blood_ab)] AS seen
    FROM facility_daily
    WHERE blood_a >= 0 AND blood_b >= 0 AND blood_o >= 0 AND blood_ab >= 0
    GROUP BY hospital
), cells AS (
    SELECT row_no, report_date, hospital, daily, unnest(['a', 'b', 'o', 'ab']) AS blood_type,
        unnest([blood_a, blood_b, blood_o, blood_ab]) AS n, unnest(seen) AS seen
    FROM (SELECT *, row_number() OVER () AS row_no FROM facility_daily)
    LEFT JOIN weights USING (hospital)
    WHERE hospital IS NOT NULL AND daily IS NOT NULL
)
SELECT report_date, hospital, blood_type,
    greatest(daily - sum(coalesce(n, 0)) OVER report, 0) * (1 + coalesce(seen, 0))
        / sum(1 + coalesce(seen, 0)) FILTER (n IS NULL) OVER report AS estimate
FROM cells
WINDOW report AS (PARTITION BY row_no)
QUALIFY n IS NULL
