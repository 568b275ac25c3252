-- uses: waiting_matrix_lines
SELECT * EXCLUDE (workbook, sheet) FROM waiting_matrix_lines
