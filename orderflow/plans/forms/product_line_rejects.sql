-- uses: checked_product_lines
SELECT row_id, pos, workbook, sheet, submission_id, piece, reject_reason
FROM checked_product_lines
WHERE reject_reason IS NOT NULL
