WITH accepted AS (
    SELECT DISTINCT u.*, landed_at
    FROM facility_updates u JOIN deliveries USING (delivery_id)
    WHERE http_status = 200 AND report_date IS NOT NULL AND hospital IS NOT NULL
), newest AS (
    SELECT * FROM accepted
    QUALIFY update_id = max(update_id) OVER (PARTITION BY report_date, hospital)
)
SELECT state, window_end, count(*) AS reports, coalesce(sum(daily), 0)::BIGINT AS total_donation,
    100 * total_donation / nullif(sum(total_donation) OVER (), 0) AS pct
FROM (SELECT *, max(report_date) OVER () AS window_end FROM newest)
JOIN facility_state USING (hospital)
WHERE state IS NOT NULL AND report_date >= window_end - 49
GROUP BY state, window_end
