-- uses: purchase_order_totals, sent_orders, log_acknowledgements, invoiced_order_lines
WITH staged AS (
    SELECT po_no, min(created_at) AS staged_at, min(ordered_at) AS booked_at, min(invoice_date) AS invoiced_at
    FROM purchase_order_totals
    JOIN staged_orders ON contains(customer_po, po_no)
    LEFT JOIN order_headers USING (doc_ref)
    LEFT JOIN invoiced_order_lines USING (header_id)
    GROUP BY po_no
)
SELECT po_no, submitted_at, sent_at, logged_at, staged_at, booked_at, invoiced_at,
    CASE
        WHEN invoiced_at IS NOT NULL THEN 'invoiced'
        WHEN booked_at IS NOT NULL THEN 'booked'
        WHEN staged_at IS NOT NULL THEN 'staged'
        WHEN logged_at IS NOT NULL THEN 'logged'
        WHEN sent_at IS NOT NULL THEN 'sent'
        ELSE 'submitted'
    END AS stage
FROM purchase_order_totals
LEFT JOIN (SELECT po_no, min(run_at) AS sent_at FROM sent_orders GROUP BY po_no) USING (po_no)
LEFT JOIN (SELECT po_no, min(logged_at) AS logged_at FROM log_acknowledgements GROUP BY po_no) USING (po_no)
LEFT JOIN staged USING (po_no)
