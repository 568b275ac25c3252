-- uses: current_order_lines, document_lines
WITH pairs AS (
    SELECT DISTINCT po_no, doc_ref
    FROM (SELECT DISTINCT po_no FROM current_order_lines)
    JOIN staged_orders ON contains(customer_po, po_no)
), on_form AS (
    SELECT po_no, doc_ref, item_code, sum(quantity) AS form_quantity
    FROM pairs JOIN current_order_lines USING (po_no)
    GROUP BY ALL
), staged AS (
    SELECT po_no, doc_ref, item_code, sum(coalesce(quantity, 0)) AS staged_quantity
    FROM pairs JOIN document_lines USING (doc_ref)
    WHERE item_code IS NOT NULL
    GROUP BY ALL
)
SELECT po_no, doc_ref, item_code, form_quantity, staged_quantity,
    CASE
        WHEN staged_quantity IS NULL THEN 'not_staged'
        WHEN form_quantity IS NULL THEN 'not_ordered'
        ELSE 'quantity'
    END AS difference
FROM on_form
FULL JOIN staged USING (po_no, doc_ref, item_code)
WHERE form_quantity IS DISTINCT FROM staged_quantity
