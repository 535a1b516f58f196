WITH days AS (
    SELECT hospital, report_date, sum(daily)::BIGINT AS day_total
    FROM facility_daily
    WHERE hospital IS NOT NULL AND report_date IS NOT NULL AND daily IS NOT NULL
    GROUP BY ALL
), splits AS (
    SELECT hospital, report_date AS shift_date,
        avg(day_total) OVER earlier AS mean_before, avg(day_total) OVER later AS mean_after,
        var_pop(day_total) OVER earlier * count(*) OVER earlier
            + var_pop(day_total) OVER later * count(*) OVER later AS squares
    FROM days
    WINDOW earlier AS (
        PARTITION BY hospital ORDER BY report_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), later AS (
        PARTITION BY hospital ORDER BY report_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    )
    QUALIFY count(*) OVER earlier >= 28 AND count(*) OVER later >= 28
)
SELECT * EXCLUDE (squares)
FROM splits
QUALIFY row_number() OVER (PARTITION BY hospital ORDER BY round(squares, 6), shift_date) = 1
