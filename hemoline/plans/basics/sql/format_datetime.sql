SELECT update_id, strftime(report_date, '%d-%m-%Y') AS date_label,
    strftime(landed_at, '%Y-%m-%d') AS landed_day, strftime(landed_at, '%H:%M') AS landed_time
FROM facility_updates JOIN deliveries USING (delivery_id)
