WITH hospitals AS (
    SELECT hospital, coalesce(sum(daily), 0)::BIGINT AS total_donation
    FROM facility_daily
    WHERE hospital IS NOT NULL
    GROUP BY hospital
)
SELECT hospital, coalesce(printf('%s: %d (%.2f%%)', hospital, total_donation,
    total_donation / nullif(sum(total_donation) OVER (), 0) * 100), '') AS label
FROM hospitals
