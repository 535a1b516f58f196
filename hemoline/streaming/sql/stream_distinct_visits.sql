SELECT DISTINCT donor_id, visit_date
FROM visit_deliveries JOIN deliveries USING (delivery_id)
WHERE http_status = 200 AND donor_id IS NOT NULL AND visit_date IS NOT NULL
