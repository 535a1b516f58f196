WITH located AS (
    SELECT *
    FROM facility_daily JOIN facility_state USING (hospital)
    WHERE report_date IS NOT NULL AND state IS NOT NULL
), hospitals AS (
    SELECT state, hospital, coalesce(sum(daily), 0)::BIGINT AS total_donation
    FROM located
    WHERE report_date >= (SELECT max(report_date) - 49 FROM facility_daily)
    GROUP BY ALL
)
SELECT state,
    (row_number() OVER (PARTITION BY state ORDER BY total_donation DESC, hospital))::INT AS place,
    hospital, total_donation,
    100 * total_donation / nullif(sum(total_donation) OVER (PARTITION BY state), 0) AS state_pct
FROM hospitals
QUALIFY place <= 3
