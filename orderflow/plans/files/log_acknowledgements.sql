-- uses: file_lines
SELECT file_path, line_no, regexp_extract(string_split(line, 'OrderNo :')[2], '[^\t-\r\x{85}\p{Z}]+') AS po_no,
    station, modified_at AS logged_at
FROM file_lines
WHERE is_success_log AND po_no <> ''
