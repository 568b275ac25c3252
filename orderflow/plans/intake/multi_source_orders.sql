-- uses: waiting_list_lines, waiting_matrix_lines
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(delivery_date_required, '\d\d?-\d\d?-\d{4}')
            AND delivery_date_required NOT LIKE '%0000'
            THEN try_strptime(delivery_date_required, '%d-%m-%Y')::DATE END AS delivery_day
    FROM waiting_matrix_lines
)
SELECT * EXCLUDE (row_id, pos) FROM waiting_list_lines
UNION ALL BY NAME
SELECT 'matrix' AS profile, order_type AS type, * EXCLUDE (order_type, delivery_day) REPLACE (
    '' AS buyer_code, '' AS weight,
    quantity_required::DECIMAL(18,4) AS quantity_required, quantity_supplier::DECIMAL(18,4) AS quantity_supplier,
    strftime(order_date, '%d/%m/%Y') AS order_date, strftime(order_date, '%d/%m/%Y') AS purchase_order_date,
    strftime(delivery_day, '%d/%m/%Y') AS delivery_date_required,
    strftime(delivery_day, '%d/%m/%Y') AS delivery_date_supplier
)
FROM dated
