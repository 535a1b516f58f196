WITH RECURSIVE points AS (
    SELECT shape_id, state, point[1] AS x, point[2] AS y
    FROM (SELECT *, unnest(flatten(flatten(geometry))) AS point FROM district_shapes)
), touching AS (
    SELECT DISTINCT p.shape_id, q.shape_id AS other
    FROM points p JOIN points q USING (x, y)
    WHERE p.shape_id <> q.shape_id
), reached AS (
    SELECT shape_id, shape_id AS origin FROM district_shapes
    UNION
    SELECT other, origin FROM reached JOIN touching USING (shape_id) WHERE other > origin
), masses AS (
    SELECT shape_id, min(origin) AS mass_id FROM reached GROUP BY shape_id
)
SELECT shape_id,
    (SELECT count(*) FROM touching WHERE touching.shape_id = masses.shape_id)::INT AS neighbours,
    mass_id, count(*) OVER (PARTITION BY mass_id) AS mass_size
FROM masses
