WITH accepted AS (
    SELECT v.*
    FROM visit_deliveries v JOIN deliveries USING (delivery_id)
    WHERE http_status = 200 AND visit_date IS NOT NULL
), merged AS (
    SELECT * FROM accepted QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY visit_date)
    UNION ALL BY NAME
    SELECT * FROM visits ANTI JOIN accepted USING (visit_date)
)
SELECT visit_date, max(delivery_id) AS delivery_id, count(*) AS visits,
    count(DISTINCT donor_id) AS donors
FROM merged
WHERE visit_date IS NOT NULL
GROUP BY visit_date
