-- uses: document_lines
SELECT line_id, h.doc_ref, item_code, min(unit_price) AS quoted_price, unit_selling_price AS booked_price,
    (booked_price::DECIMAL(38,4) - quoted_price) * ordered_quantity AS amount_difference
FROM order_lines
JOIN order_headers h USING (header_id)
JOIN document_lines d ON d.doc_ref = h.doc_ref AND item_code = trim(ordered_item, ' ') AND uom = order_uom
GROUP BY line_id, h.doc_ref, item_code, unit_selling_price, ordered_quantity
HAVING bool_and(unit_price <> unit_selling_price)
