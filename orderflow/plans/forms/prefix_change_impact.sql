-- uses: accepted_order_lines, processed_ledger
WITH reclassed AS (
    SELECT row_id, pos, profile, item_code, po_no,
        submission_id || if(regexp_matches(item_code, '^(FR|ZF|FSI|ZKF|CH|RMFR|FF|RMV)'), '-F', '-D') AS new_po_no
    FROM accepted_order_lines
)
SELECT l.*,
    CASE
        WHEN was.po_no IS NOT NULL AND will.po_no IS NULL THEN 'sent_again'
        WHEN was.po_no IS NULL AND will.po_no IS NOT NULL THEN 'hidden'
        WHEN was.po_no IS NULL THEN 'moved'
        ELSE 'none'
    END AS effect
FROM reclassed l
LEFT JOIN processed_ledger was ON was.po_no = l.po_no
LEFT JOIN processed_ledger will ON will.po_no = l.new_po_no
WHERE l.po_no <> l.new_po_no
