SELECT * EXCLUDE (content, utf8),
    folder = 'done' AND ends_with(file_name, '.txt') AS is_success_log,
    if(utf8 IS NULL, 'latin-1', 'utf-8') AS encoding,
    coalesce(utf8, array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(content), '..')], ''))
        AS text
FROM (SELECT *, try(decode(content)) AS utf8 FROM landed_files WHERE folder <> 'forms')
