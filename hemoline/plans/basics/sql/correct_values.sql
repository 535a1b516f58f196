SELECT shape_id,
    if(state = (SELECT name FROM state_shapes WHERE feature_pos = 0), 'Velmora', state) AS state,
    name
FROM district_shapes
