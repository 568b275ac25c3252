-- uses: sent_orders
SELECT DISTINCT po_no, doc_ref
FROM (SELECT DISTINCT po_no FROM sent_orders)
LEFT JOIN staged_orders ON contains(customer_po, po_no)
