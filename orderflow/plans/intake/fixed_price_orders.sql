-- uses: waiting_list_lines
SELECT * EXCLUDE (row_id, pos, workbook, sheet, profile)
FROM waiting_list_lines
WHERE profile = 'fixed_price'
