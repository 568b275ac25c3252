-- uses: product_pieces
SELECT submission_id || if(regexp_matches(item_name, '^(FR|ZF|FSI)'), '-F', '-D') AS po_no,
    coalesce(
        CASE WHEN regexp_full_match(delivery_date, '\d\d?-\d\d?-\d{4}') AND delivery_date NOT LIKE '%0000'
            THEN try_strptime(delivery_date, '%d-%m-%Y')::DATE END,
        CASE WHEN regexp_full_match(delivery_date, '\d{4}-\d\d-\d\d') AND delivery_date NOT LIKE '0000%'
            THEN TRY_CAST(delivery_date AS DATE) END
    ) AS delivery_date_required,
    string_split(outlet, '-')[1] AS business_outlet, string_split(outlet, '-')[2] AS bill_to,
    item_name, raw_code AS supplier_item_code, unit_price, quantity AS quantity_required, uom,
    unit_price::DECIMAL(38,4) * quantity AS amount_required, '' AS buyer_code, 'Example Foods' AS Supplier,
    TIMESTAMP '2025-03-31' AS order_date, '' AS quantity_supplier, '' AS weight, amount_required AS amount_supplier,
    '' AS delivery_date_supplier, remark AS specific_request, order_date AS purchase_order_date, remark,
    if(ends_with(po_no, '-F'), 1019, 1016) AS type
FROM product_pieces
JOIN list_submissions USING (row_id)
WHERE profile = 'prototype'
    AND NOT (is_item AND (attribute_count > 3 OR (price_text IS NOT NULL AND unit_price IS NULL) OR quantity IS NULL))
