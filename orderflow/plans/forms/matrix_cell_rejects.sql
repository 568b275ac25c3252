-- uses: unpivot_matrix, matrix_price_list
SELECT workbook, sheet, submission_id, outlet, item_code, uom, bad_value, 'bad_quantity' AS reject_reason
FROM unpivot_matrix
JOIN matrix_price_list USING (header)
WHERE quantity IS NULL
