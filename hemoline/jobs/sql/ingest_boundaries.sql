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
        regexp_replace((feature -> '$.geometry.coordinates')::VARCHAR,
            '(\[[0-9eE.+-]+,[0-9eE.+-]+),[^\[\]{]+\]', '\1]', 'g') AS flat,
        CASE feature ->> '$.geometry.type'
            WHEN 'Polygon' THEN '[' || flat || ']' WHEN 'MultiPolygon' THEN flat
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
), measured AS (
    SELECT *, [p[1] FOR p IN flatten(flatten(geometry))] AS xs,
        [p[2] FOR p IN flatten(flatten(geometry))] AS ys
    FROM shapes
)
SELECT file_id, feature_pos, if(geometry IS NULL, 'bad_geometry', 'ok') AS status, name,
    len(geometry)::INT AS polygons, len(flatten(geometry))::INT AS rings, len(xs)::INT AS points,
    list_min(xs) AS min_x, list_min(ys) AS min_y, list_max(xs) AS max_x, list_max(ys) AS max_y
FROM measured
UNION ALL BY NAME
SELECT file_id, -1 AS feature_pos, 'bad_file' AS status FROM files WHERE NOT readable
