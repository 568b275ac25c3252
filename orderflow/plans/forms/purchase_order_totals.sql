-- uses: current_order_lines
SELECT po_no, row_id, submitted_at, profile, bill_to, ship_to, delivery_day,
    if(ends_with(po_no, '-F'), 1019, 1016) AS type,
    count(*) AS line_count, count(DISTINCT item_code) AS item_count, sum(amount) AS amount
FROM current_order_lines
GROUP BY ALL
