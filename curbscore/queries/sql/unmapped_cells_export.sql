SELECT * EXCLUDE (new_id) FROM unmapped_cells
