-- uses: waiting_list_lines
SELECT * EXCLUDE (workbook, sheet, profile) FROM waiting_list_lines
