-- uses: document_lines
WITH documents AS (
    SELECT doc_ref, min(created_at) AS staged_at
    FROM staged_orders
    ANTI JOIN order_headers USING (doc_ref)
    GROUP BY doc_ref
), lines AS (
    SELECT doc_ref, count(*) AS line_count, sum(quantity::DECIMAL(38,4) * unit_price) AS amount
    FROM document_lines
    GROUP BY doc_ref
), complaints AS (
    SELECT doc_ref, count(*) AS message_count,
        list_sort(list_distinct(flatten(list([t.message_text FOR t IN texts IF t.lang = 'en'])))) AS messages
    FROM staging_messages
    GROUP BY doc_ref
)
SELECT doc_ref, staged_at, coalesce(line_count, 0) AS line_count, coalesce(amount, 0) AS amount,
    coalesce(message_count, 0) AS message_count, coalesce(messages, []) AS messages
FROM documents
LEFT JOIN lines USING (doc_ref)
LEFT JOIN complaints USING (doc_ref)
