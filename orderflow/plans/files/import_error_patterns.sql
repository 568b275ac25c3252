-- uses: file_lines
SELECT array_to_string([if(regexp_matches(token, '[0-9]'), '#', token) FOR token IN tokens], ' ') AS pattern,
    count(*) AS line_count, count(DISTINCT file_path) AS file_count, count(DISTINCT station) AS station_count,
    min(modified_at) AS first_seen_at, max(modified_at) AS last_seen_at
FROM (SELECT *, regexp_extract_all(line, '[^\t-\r\x{85}\p{Z}]+') AS tokens FROM file_lines)
WHERE folder = 'errors' AND contains(file_name, 'ErrorLogCS') AND len(tokens) > 0
GROUP BY pattern
