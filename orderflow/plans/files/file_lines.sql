-- uses: file_texts
SELECT * EXCLUDE (lines), generate_subscripts(lines, 1) AS line_no, rtrim(unnest(lines), chr(13) || chr(10)) AS line
FROM (SELECT * EXCLUDE (text), regexp_extract_all(text, '[^\r\n]*(\r\n|\r|\n)|[^\r\n]+') AS lines FROM file_texts)
