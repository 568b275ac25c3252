SELECT invoice_line_id, invoice_id, invoice_number, invoice_date, ship_to_site_use_id, creation_date, item_id,
    description, header_id, salesrep_id, line_id, ship_to_org_id, ordered_item, order_uom, invoiced_quantity,
    unit_selling_price
FROM invoice_lines
JOIN invoices USING (invoice_id)
JOIN order_lines ON line_id = order_line_ref
JOIN order_headers USING (header_id)
WHERE TRY_CAST(regexp_extract(order_number_ref, '^ *(\d+) *$', 1) AS BIGINT) = order_number
