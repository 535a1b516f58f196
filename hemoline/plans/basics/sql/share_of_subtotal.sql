WITH located AS (
    SELECT *
    FROM facility_daily JOIN facility_state USING (hospital)
    WHERE report_date IS NOT NULL AND state IS NOT NULL
)
SELECT state, hospital, coalesce(sum(daily), 0)::BIGINT AS total_donation,
    100 * total_donation / nullif(sum(total_donation) OVER (PARTITION BY state), 0) AS state_pct
FROM located
GROUP BY state, hospital
