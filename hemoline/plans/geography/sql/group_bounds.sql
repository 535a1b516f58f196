WITH points AS (
    SELECT shape_id, state, point[1] AS x, point[2] AS y
    FROM (SELECT *, unnest(flatten(flatten(geometry))) AS point FROM district_shapes)
)
SELECT d.state, count(DISTINCT shape_id) AS shapes, min(x) AS min_x, min(y) AS min_y,
    max(x) AS max_x, max(y) AS max_y
FROM district_shapes d LEFT JOIN points USING (shape_id)
WHERE d.state IS NOT NULL
GROUP BY d.state
