-- uses: sent_order_documents, document_lines
WITH first_lines AS (
    SELECT * FROM document_lines
    QUALIFY row_number() OVER (PARTITION BY doc_ref ORDER BY line_no NULLS LAST, item_code NULLS LAST) = 1
), first_messages AS (
    SELECT doc_ref, texts[1].message_text AS message_text FROM staging_messages WHERE len(texts) > 0
    QUALIFY row_number() OVER (PARTITION BY doc_ref ORDER BY transaction_id) = 1
)
SELECT po_no, doc_ref, line_no, item_code, message_text
FROM sent_order_documents
LEFT JOIN first_lines USING (doc_ref)
LEFT JOIN first_messages USING (doc_ref)
