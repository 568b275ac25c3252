-- uses: waiting_list_lines
SELECT l.workbook, row_number() OVER (PARTITION BY l.workbook ORDER BY sheet_pos, po_no, row_id, pos) AS line_no,
    sheet_pos, po_no, row_id, pos, supplier_item_code AS item_code
FROM waiting_list_lines l
JOIN list_submissions USING (row_id)
