SELECT DISTINCT * FROM (SELECT doc_ref, unnest(staged_lines, recursive := true) FROM staged_orders)
