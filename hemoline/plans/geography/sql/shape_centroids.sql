WITH polygons AS (
    SELECT shape_id, unnest(geometry) AS polygon, generate_subscripts(geometry, 1) AS polygon_no
    FROM district_shapes
), rings AS (
    SELECT shape_id, polygon_no, generate_subscripts(polygon, 1) AS ring_no,
        list_filter(unnest(polygon), lambda p: p[1] + p[2] IS NOT NULL) AS ring
    FROM polygons
), triangles AS (
    -- A fan of triangles from each ring's first point.
    SELECT shape_id, polygon_no, ring_no,
        ((b[1] - a[1]) * (c[2] - a[2]) - (c[1] - a[1]) * (b[2] - a[2])) / 2 AS area,
        (a[1] + b[1] + c[1]) / 3 AS x, (a[2] + b[2] + c[2]) / 3 AS y
    FROM (
        SELECT * EXCLUDE (ring), ring[1] AS a, unnest(ring[:-2]) AS b, unnest(ring[2:]) AS c
        FROM rings
    )
), signed AS (
    SELECT *,
        sign(sum(area) OVER (PARTITION BY shape_id, polygon_no, ring_no))
            * if(ring_no = 1, area, -area) AS weight
    FROM triangles
), centres AS (
    SELECT shape_id, sum(weight) AS area,
        sum(weight * x) / sum(weight) AS centroid_x, sum(weight * y) / sum(weight) AS centroid_y
    FROM signed
    GROUP BY shape_id
    HAVING abs(sum(weight)) > 1e-14
)
SELECT shape_id, coalesce(area, 0) AS area, centroid_x, centroid_y
FROM district_shapes LEFT JOIN centres USING (shape_id)
