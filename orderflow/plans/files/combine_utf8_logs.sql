-- uses: file_texts, decode_log_lines
SELECT f.file_path, if(f.encoding = 'utf-8', 'combined', 'skipped') AS status, count(line_no) AS line_count
FROM file_texts f
LEFT JOIN decode_log_lines l ON l.file_path = f.file_path AND l.encoding = 'utf-8'
WHERE is_success_log
GROUP BY ALL
