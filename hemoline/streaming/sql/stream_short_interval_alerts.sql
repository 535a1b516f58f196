WITH days AS (
    SELECT DISTINCT donor_id, visit_date
    FROM visit_deliveries JOIN deliveries USING (delivery_id)
    WHERE http_status = 200
)
SELECT later.donor_id, later.visit_date, max(earlier.visit_date) AS previous_date,
    (later.visit_date - max(earlier.visit_date))::INT AS gap_days
FROM days later
JOIN days earlier ON earlier.donor_id = later.donor_id AND earlier.visit_date < later.visit_date
GROUP BY later.donor_id, later.visit_date
HAVING gap_days < 56
