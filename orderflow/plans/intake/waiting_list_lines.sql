-- uses: accepted_order_lines, processed_ledger
SELECT row_id, pos, l.workbook, l.sheet, l.profile,
    po_no, '' AS buyer_code, ship_to AS business_outlet, 'Example Foods' AS Supplier, '31/03/2025' AS order_date,
    item_code AS supplier_item_code, item_name, uom,
    quantity AS quantity_required, quantity AS quantity_supplier, '' AS weight, unit_price,
    amount AS amount_required, amount AS amount_supplier,
    strftime(delivery_day, '%d/%m/%Y') AS delivery_date_required,
    strftime(delivery_day, '%d/%m/%Y') AS delivery_date_supplier,
    remark AS specific_request, '31/03/2025' AS purchase_order_date, remark, bill_to,
    if(ends_with(po_no, '-F'), 1019, 1016) AS type
FROM accepted_order_lines l
JOIN list_submissions USING (row_id)
ANTI JOIN processed_ledger USING (po_no)
