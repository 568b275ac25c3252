-- uses: filled_matrix_cells
SELECT DISTINCT * EXCLUDE (fetched_at) FROM filled_matrix_cells
