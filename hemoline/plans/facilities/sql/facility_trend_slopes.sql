WITH days AS (
    SELECT hospital, report_date, sum(daily)::BIGINT AS day_total
    FROM facility_daily
    WHERE hospital IS NOT NULL AND report_date IS NOT NULL AND daily IS NOT NULL
    GROUP BY ALL
), points AS (
    SELECT hospital, day_total AS y,
        report_date - max(report_date) OVER (PARTITION BY hospital) AS x
    FROM days
)
SELECT hospital, count(*)::INT AS dates, regr_slope(y, x) * 365 AS yearly_change,
    regr_intercept(y, x) AS fitted_last, if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM points
GROUP BY hospital
HAVING count(*) >= 28
