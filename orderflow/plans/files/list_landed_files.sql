SELECT file_path, station, file_name, modified_at, octet_length(content) AS size_bytes,
    CASE
        WHEN folder = 'forms' AND ends_with(file_name, '.xlsx') AND NOT starts_with(file_name, '~') THEN 'workbook'
        WHEN folder = 'done' AND ends_with(file_name, '.txt') THEN 'success_log'
        WHEN folder = 'errors' AND contains(file_name, 'ErrorLogCS') THEN 'error_log'
        WHEN folder = 'lookups' THEN 'lookup'
        ELSE 'ignored'
    END AS role
FROM landed_files
