WITH polygons AS (
    SELECT feature_pos, name, unnest(geometry) AS polygon,
        generate_subscripts(geometry, 1) AS polygon_no
    FROM state_shapes
), rings AS (
    SELECT * EXCLUDE (polygon), unnest(polygon) AS ring, generate_subscripts(polygon, 1) AS ring_no
    FROM polygons
), edges AS (
    SELECT * EXCLUDE (a, b), a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (SELECT * EXCLUDE (ring), unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings)
), anchors AS (
    SELECT shape_id, state, geometry[1][1][1][1] AS x, geometry[1][1][1][2] AS y
    FROM district_shapes
), tests AS (
    SELECT shape_id, feature_pos, name, polygon_no, ring_no,
        bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
            AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_ring,
        count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1
            AS inside
    FROM anchors JOIN edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY ALL
), containing AS (
    SELECT DISTINCT ON (shape_id) shape_id, feature_pos, name AS located_state
    FROM tests
    GROUP BY shape_id, feature_pos, name, polygon_no
    HAVING bool_or(on_ring) OR list(ring_no) FILTER (inside) = [1]
    ORDER BY shape_id, feature_pos
)
SELECT shape_id, feature_pos, located_state, coalesce(state = located_state, false) AS agrees
FROM anchors LEFT JOIN containing USING (shape_id)
