SELECT delivery_id, strftime(landed_at, '%Y-%m-%d') AS landed_day,
    strftime(landed_at, '%H:%M') AS landed_time,
    coalesce(http_status = 200 AND hour(landed_at) < 16, false) AS in_time,
    count(DISTINCT update_id) AS updates,
    count(DISTINCT update_id) FILTER (landed_at::DATE - report_date > 3) AS late_updates,
    max(landed_at::DATE - report_date)::INT AS max_lag_days
FROM deliveries LEFT JOIN facility_updates USING (delivery_id)
GROUP BY delivery_id, landed_at, http_status
