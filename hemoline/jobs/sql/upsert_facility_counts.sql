WITH accepted AS (
    SELECT DISTINCT u.*, landed_at
    FROM facility_updates u JOIN deliveries USING (delivery_id)
    WHERE http_status = 200 AND report_date IS NOT NULL AND hospital IS NOT NULL
), newest AS (
    SELECT * FROM accepted
    QUALIFY update_id = max(update_id) OVER (PARTITION BY report_date, hospital)
), held AS (
    SELECT * FROM facility_daily
    WHERE report_date IS NOT NULL AND hospital IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY report_date, hospital
        ORDER BY daily DESC, blood_a DESC, blood_b DESC, blood_o DESC, blood_ab DESC
    ) = 1
)
SELECT report_date, hospital, n.daily, n.blood_a, n.blood_b, n.blood_o, n.blood_ab, update_id,
    if(held.hospital IS NULL, 'inserted', 'updated') AS action
FROM newest n LEFT JOIN held USING (report_date, hospital)
UNION ALL
SELECT report_date, hospital, daily, blood_a, blood_b, blood_o, blood_ab, NULL, 'kept'
FROM held ANTI JOIN newest USING (report_date, hospital)
