WITH accepted AS (
    SELECT DISTINCT u.*, landed_at
    FROM facility_updates u JOIN deliveries USING (delivery_id)
    WHERE http_status = 200 AND report_date IS NOT NULL AND hospital IS NOT NULL
), openers AS (
    SELECT *, [daily, blood_a, blood_b, blood_o, blood_ab] AS counts
    FROM accepted
    QUALIFY counts IS DISTINCT FROM
        lag(counts) OVER (PARTITION BY report_date, hospital ORDER BY update_id)
)
SELECT report_date, hospital, (row_number() OVER history)::INT AS version_no, update_id, daily,
    landed_at AS valid_from, lead(landed_at) OVER history AS valid_to,
    daily - lag(daily) OVER history AS daily_change
FROM openers
WINDOW history AS (PARTITION BY report_date, hospital ORDER BY update_id)
