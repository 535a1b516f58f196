WITH reports AS (
    SELECT report_date, coalesce(first(daily ORDER BY update_id), 0) AS first_count,
        coalesce(last(daily ORDER BY update_id), 0) AS final_count
    FROM facility_updates JOIN deliveries USING (delivery_id)
    WHERE http_status = 200 AND report_date IS NOT NULL AND hospital IS NOT NULL
    GROUP BY report_date, hospital
)
SELECT report_date, count(*) AS reports, count(*) FILTER (first_count <> final_count) AS corrected,
    sum(first_count)::BIGINT AS first_total, sum(final_count)::BIGINT AS final_total,
    100 * (final_total - first_total) / nullif(first_total, 0) AS change_pct
FROM reports
GROUP BY report_date
