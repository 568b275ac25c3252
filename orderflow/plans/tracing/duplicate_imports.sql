-- uses: sent_order_documents
SELECT po_no, list_sort(list(DISTINCT doc_ref)) AS doc_refs, count(DISTINCT header_id) AS booked_orders,
    coalesce(sum(ordered_quantity::DECIMAL(38,4) * unit_selling_price), 0) AS booked_amount
FROM sent_order_documents
LEFT JOIN order_headers USING (doc_ref)
LEFT JOIN order_lines USING (header_id)
GROUP BY po_no
HAVING count(DISTINCT doc_ref) > 1
