WITH files AS (
    SELECT file_id, if(json_valid(content), content, NULL)::JSON AS document,
        coalesce(
            (document ->> '$.type') = 'FeatureCollection'
            AND json_type(document, '$.features') = 'ARRAY', false
        ) AS readable
    FROM boundary_files
), features AS (
    SELECT file_id, unnest(members) AS feature, generate_subscripts(members, 1) - 1 AS feature_pos
    FROM (SELECT file_id, json_extract(document, '$.features[*]') AS members
        FROM files WHERE readable)
), nested AS (
    SELECT file_id, feature_pos::INT AS feature_pos, feature ->> '$.properties.name' AS name,
        CASE feature ->> '$.geometry.type'
            WHEN 'Polygon' THEN '[' || (feature -> '$.geometry.coordinates')::VARCHAR || ']'
            WHEN 'MultiPolygon' THEN (feature -> '$.geometry.coordinates')::VARCHAR
        END AS coordinates
    FROM features
), shapes AS (
    -- With each point written as p, what remains must be three levels of brackets around points.
    SELECT file_id, feature_pos, name,
        if(outline LIKE '%p%' AND regexp_full_match(outline, '\[(\[(\[(p,?)*\],?)*\],?)*\]'),
            coordinates, NULL)::JSON::DOUBLE[][][][] AS geometry
    FROM (
        SELECT *, regexp_replace(coordinates, '\[[0-9eE.+-]+(,[0-9eE.+-]+)+\]', 'p', 'g') AS outline
        FROM nested
    )
), polygons AS (
    SELECT file_id, feature_pos, unnest(geometry) AS polygon,
        generate_subscripts(geometry, 1) AS polygon_no
    FROM shapes
), rings AS (
    SELECT file_id, feature_pos, polygon_no, generate_subscripts(polygon, 1) AS ring_no,
        list_filter(unnest(polygon), lambda p: p[1] + p[2] IS NOT NULL) AS ring
    FROM polygons
), triangles AS (
    -- A fan of triangles from each ring's first point.
    SELECT file_id, feature_pos, polygon_no, ring_no,
        ((b[1] - a[1]) * (c[2] - a[2]) - (c[1] - a[1]) * (b[2] - a[2])) / 2 AS area,
        (a[1] + b[1] + c[1]) / 3 AS x, (a[2] + b[2] + c[2]) / 3 AS y
    FROM (
        SELECT * EXCLUDE (ring), ring[1] AS a, unnest(ring[:-2]) AS b, unnest(ring[2:]) AS c
        FROM rings
    )
), signed AS (
    SELECT *,
        sign(sum(area) OVER (PARTITION BY file_id, feature_pos, polygon_no, ring_no))
            * if(ring_no = 1, area, -area) AS weight
    FROM triangles
), centres AS (
    SELECT file_id, feature_pos, sum(weight) AS area,
        sum(weight * x) / sum(weight) AS centroid_x, sum(weight * y) / sum(weight) AS centroid_y
    FROM signed
    GROUP BY file_id, feature_pos
    HAVING abs(sum(weight)) > 1e-14
)
SELECT file_id, feature_pos, name, coalesce(area, 0) AS area, centroid_x, centroid_y
FROM shapes LEFT JOIN centres USING (file_id, feature_pos)
WHERE geometry IS NOT NULL
