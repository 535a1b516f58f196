SELECT shape_id, state, d.name
FROM district_shapes d ANTI JOIN state_shapes s ON s.name = state AND feature_pos IN (1, 10)
