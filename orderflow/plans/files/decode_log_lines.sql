-- uses: file_lines
SELECT file_path, line_no, encoding, line FROM file_lines WHERE is_success_log
