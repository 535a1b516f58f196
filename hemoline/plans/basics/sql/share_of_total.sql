WITH hospitals AS (
    SELECT hospital, coalesce(sum(daily), 0)::BIGINT AS total_donation
    FROM facility_daily
    WHERE hospital IS NOT NULL
    GROUP BY hospital
)
SELECT *, 100 * total_donation / nullif(sum(total_donation) OVER (), 0) AS pct FROM hospitals
