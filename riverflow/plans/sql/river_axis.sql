SELECT river_id, vpu, row_number() OVER (ORDER BY vpu, river_pos) - 1 AS axis_index FROM network
