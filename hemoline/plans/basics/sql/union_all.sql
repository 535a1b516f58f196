SELECT v.* FROM visit_deliveries v JOIN deliveries USING (delivery_id) WHERE http_status = 200
UNION ALL BY NAME
SELECT * FROM visits
