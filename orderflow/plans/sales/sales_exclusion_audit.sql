-- uses: invoiced_order_lines, customer_sites
SELECT date_trunc('month', i.invoice_date)::DATE AS invoice_month,
    CASE
        WHEN i.invoice_id IS NULL THEN 'no_invoice'
        WHEN o.line_id IS NULL THEN 'no_order_line'
        WHEN b.line_id IS NULL THEN 'order_mismatch'
        WHEN c.site_use_id IS NULL THEN 'no_customer_site'
        WHEN rep.record_id IS NULL THEN 'no_sales_rep'
        WHEN m.item_id IS NULL THEN 'no_item'
        WHEN len(conversion_rates) = 0 THEN 'no_conversion'
        WHEN coalesce(o.invoiced_quantity, 0) = 0 THEN 'no_quantity'
        WHEN l.description IS NULL OR l.description LIKE '100%' THEN 'excluded_description'
        ELSE 'reported'
    END AS outcome,
    count(*) AS line_count
FROM invoice_lines l
LEFT JOIN invoices i ON i.invoice_id = l.invoice_id
LEFT JOIN order_lines o ON o.line_id = l.order_line_ref
LEFT JOIN invoiced_order_lines b ON b.invoice_line_id = l.invoice_line_id
LEFT JOIN customer_sites c ON c.site_use_id = i.ship_to_site_use_id
LEFT JOIN master_records rep ON rep.kind = 'sales_rep' AND rep.record_id = b.salesrep_id
LEFT JOIN item_master m ON m.organization_id = 82 AND m.item_id = l.item_id
GROUP BY ALL
