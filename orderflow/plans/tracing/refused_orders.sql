-- uses: file_lines, processed_ledger
WITH errors AS (
    SELECT *, regexp_extract(string_split(line, 'OrderNo :')[2], '[^\t-\r\x{85}\p{Z}]+') AS po_no
    FROM file_lines
    WHERE folder = 'errors' AND contains(file_name, 'ErrorLogCS')
)
SELECT po_no, count(*) AS error_count, min(modified_at) AS first_refused_at, max(modified_at) AS last_refused_at,
    last(line ORDER BY modified_at, file_path, line_no) AS last_error,
    po_no IN (FROM processed_ledger) AS is_imported
FROM errors
WHERE po_no <> ''
GROUP BY po_no
