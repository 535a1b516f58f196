WITH accepted AS (
    SELECT v.*
    FROM visit_deliveries v JOIN deliveries USING (delivery_id)
    WHERE http_status = 200 AND visit_date IS NOT NULL
), versions AS (
    SELECT *, lag(delivery_id) OVER (PARTITION BY visit_date ORDER BY delivery_id) AS previous
    FROM (SELECT DISTINCT delivery_id, visit_date FROM accepted)
), replaced AS (
    SELECT v.delivery_id, donor_id, v.visit_date, birth_date
    FROM versions v
    JOIN (SELECT * FROM accepted UNION ALL BY NAME SELECT * FROM visits) r
        ON r.visit_date = v.visit_date AND r.delivery_id IS NOT DISTINCT FROM previous
), changes AS (
    SELECT *, 'added' AS change FROM (FROM accepted EXCEPT ALL FROM replaced)
    UNION ALL SELECT *, 'removed' FROM (FROM replaced EXCEPT ALL FROM accepted)
    UNION ALL SELECT *, 'unchanged' FROM (FROM accepted INTERSECT ALL FROM replaced)
)
SELECT delivery_id, visit_date, previous AS previous_delivery_id,
    count(*) FILTER (change = 'added') AS added, count(*) FILTER (change = 'removed') AS removed,
    count(*) FILTER (change = 'unchanged') AS unchanged
FROM versions JOIN changes USING (delivery_id, visit_date)
GROUP BY ALL
