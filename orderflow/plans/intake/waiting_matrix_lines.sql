-- uses: unpivot_matrix, matrix_price_list, processed_ledger
WITH lines AS (
    SELECT *, submission_id || if(regexp_matches(item_code, '^(FR|ZF|FSI|RMFR|RMVES)'), '-F', '-D') AS po_no,
        TRY_CAST(regexp_extract(split_part(outlet, '-', 1), '^[\t-\r\x{85}\p{Z}]*(\d+)[\t-\r\x{85}\p{Z}]*$', 1)
            AS BIGINT) AS first_id,
        TRY_CAST(regexp_extract(split_part(outlet, '-', 2), '^[\t-\r\x{85}\p{Z}]*(\d+)[\t-\r\x{85}\p{Z}]*$', 1)
            AS BIGINT) AS second_id,
        unit_price::DECIMAL(38,4) * quantity AS amount
    FROM unpivot_matrix
    JOIN matrix_price_list USING (header)
    WHERE quantity IS NOT NULL
)
SELECT workbook, sheet, po_no, NULL::VARCHAR AS buyer_code, coalesce(second_id, 0) AS business_outlet,
    'Example Foods' AS Supplier, submitted_at::DATE AS order_date, item_code AS supplier_item_code, item_name, uom,
    trunc(quantity)::BIGINT AS quantity_required, trunc(quantity)::BIGINT AS quantity_supplier,
    NULL::VARCHAR AS weight, coalesce(unit_price, 0) AS unit_price,
    amount AS amount_supplier, amount AS amount_required,
    delivery_date AS delivery_date_required, delivery_date AS delivery_date_supplier,
    NULL::VARCHAR AS specific_request, submitted_at::DATE AS purchase_order_date, NULL::VARCHAR AS remark,
    coalesce(first_id, 0) AS bill_to, if(ends_with(po_no, '-F'), 1019, 1016) AS order_type
FROM lines
ANTI JOIN processed_ledger USING (po_no)
