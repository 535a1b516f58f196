WITH reports AS (
    SELECT year(report_date)::INT AS report_year, coalesce(state, '(unmapped)') AS s, hospital AS h,
        coalesce(donations_new, 0) AS n, coalesce(donations_regular, 0) AS r,
        coalesce(donations_irregular, 0) AS i
    FROM facility_daily LEFT JOIN facility_state USING (hospital)
    WHERE report_date IS NOT NULL AND hospital IS NOT NULL
), levels AS (
    SELECT report_year, s, h, sum(n)::BIGINT AS n, sum(r)::BIGINT AS r, sum(i)::BIGINT AS i,
        CASE WHEN s IS NULL THEN 'all' WHEN h IS NULL THEN 'state' ELSE 'hospital' END AS grain
    FROM reports
    GROUP BY report_year, ROLLUP (s, h)
)
SELECT report_year, grain, coalesce(s, '(all)') AS state, coalesce(h, '(all)') AS hospital,
    n AS donations_new, r AS donations_regular, i AS donations_irregular,
    100 * r / nullif(n + r + i, 0) AS regular_pct,
    if(grain = 'all', NULL, 100) * (n + r + i) / nullif(
        sum(n + r + i) OVER (PARTITION BY report_year, grain, if(grain = 'hospital', s, NULL)), 0
    ) AS parent_pct
FROM levels
