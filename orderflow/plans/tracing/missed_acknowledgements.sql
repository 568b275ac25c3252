-- uses: sent_orders, processed_ledger, file_texts
SELECT po_no, count(*) AS file_count, min(file_path) AS first_file,
    if(bool_or(is_success_log), 'garbled_line', 'misfiled_log') AS cause
FROM (SELECT po_no FROM sent_orders EXCEPT SELECT po_no FROM processed_ledger)
JOIN file_texts ON (folder = 'done' OR starts_with(folder, 'done/')) AND contains(text, po_no)
GROUP BY po_no
