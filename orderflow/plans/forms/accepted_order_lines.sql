-- uses: checked_product_lines
WITH coded AS (
    SELECT * REPLACE (if(profile = 'fixed_price', 154.80, unit_price)::DECIMAL(18,4) AS unit_price),
        if(profile = 'legacy',
            left(regexp_extract(raw_code, '(?s)^[\t-\r\x{85}\p{Z}]*(.*?)[\t-\r\x{85}\p{Z}]*$', 1), 20),
            replace(raw_code, ' ', '')) AS item_code,
        CASE
            WHEN profile IN ('legacy', 'prototype') THEN regexp_matches(item_name, '^(FR|ZF|FSI)')
            WHEN profile = 'by_name' THEN regexp_matches(item_name, '^(FR|ZF|FSI|ZKF|CH|RMFR|FF|RMV)')
            WHEN profile = 'narrow' THEN regexp_matches(item_code, '^(FR|ZF|FSI|ZKF|CH|RMFR|FF|RMVE)')
            WHEN profile = 'fixed_price' THEN regexp_matches(item_code, '^(FR|ZF|FSI|ZKF|CH|RMFR|FF|RMV|UN|JOFRBT)')
            ELSE regexp_matches(item_code, '^(FR|ZF|FSI|ZKF|CH|RMFR|FF|RMV)')
        END AS is_frozen
    FROM checked_product_lines
    WHERE reject_reason IS NULL
)
SELECT row_id, pos, workbook, sheet, profile, submission_id, submission_id || if(is_frozen, '-F', '-D') AS po_no,
    if(profile = 'prototype', second_id, first_id) AS bill_to,
    if(profile = 'prototype', first_id, second_id) AS ship_to,
    item_code, item_name, uom, quantity, unit_price, unit_price::DECIMAL(38,4) * quantity AS amount, delivery_day
FROM coded
