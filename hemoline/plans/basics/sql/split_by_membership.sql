WITH corrected AS (
    SELECT shape_id,
        if(state = (SELECT name FROM state_shapes WHERE feature_pos = 0), 'Velmora', state)
            AS state,
        name
    FROM district_shapes
)
SELECT *, CASE WHEN state = 'Velmora' THEN 'capital'
    WHEN state IN ('Ossuvane', 'Tirrowen') THEN 'islands' ELSE 'main' END AS panel
FROM corrected
