-- uses: multi_source_orders
WITH orders AS (
    SELECT workbook, sheet, po_no,
        count(*) AS line_count, sum(quantity_required) AS quantity, sum(amount_required) AS amount
    FROM multi_source_orders
    GROUP BY ALL
)
SELECT workbook, sheet, po_no,
    (sum(line_count) OVER (PARTITION BY workbook ORDER BY place NULLS LAST, sheet, po_no) - line_count + 1)::BIGINT
        AS first_line,
    line_count, quantity, amount
FROM orders
LEFT JOIN (SELECT workbook, sheet, min(sheet_pos) AS place FROM list_submissions GROUP BY ALL) USING (workbook, sheet)
