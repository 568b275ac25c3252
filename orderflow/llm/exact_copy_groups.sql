SELECT doc_id, max(doc_id) OVER alike AS keep_id, count(*) OVER alike AS group_size,
    doc_id = max(doc_id) OVER alike AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW alike AS (PARTITION BY coalesce(text, ''))
