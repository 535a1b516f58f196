WITH hospitals AS (
    SELECT hospital, coalesce(sum(daily), 0)::BIGINT AS total_donation
    FROM facility_daily
    WHERE hospital IS NOT NULL
    GROUP BY hospital
)
SELECT hospitals.*, (total_donation - low) / greatest(high - low, 1) AS intensity
FROM hospitals, (SELECT min(total_donation) AS low, max(total_donation) AS high FROM hospitals)
