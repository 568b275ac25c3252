-- uses: file_texts
WITH pasted AS (
    SELECT regexp_extract(text, '(?s)^[\t-\r\x{85}\p{Z}]*(.*?)[\t-\r\x{85}\p{Z}]*$', 1) AS lines
    FROM file_texts
    WHERE folder = 'lookups' AND lines <> ''
), terms AS (
    SELECT DISTINCT regexp_extract(line, '(?s)^[\t-\r\x{85}\p{Z}]*(.*?)[\t-\r\x{85}\p{Z}]*$', 1) AS term
    FROM (SELECT unnest(regexp_split_to_array(lines, '\r\n|\r|\n')) AS line FROM pasted)
)
SELECT term, coalesce(list(file_path ORDER BY file_path) FILTER (file_path IS NOT NULL), []) AS files,
    coalesce(string_agg(file_path, ', ' ORDER BY file_path), 'Not found.') AS result
FROM terms
LEFT JOIN file_texts ON is_success_log AND term <> '' AND contains(text, term)
GROUP BY term
