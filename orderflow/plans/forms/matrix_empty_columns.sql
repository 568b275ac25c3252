SELECT workbook, sheet, header, count(*) AS cell_count, count(nullif(value, '')) AS filled_count,
    count(nullif(value, '')) = 0 AS is_empty
FROM (SELECT workbook, sheet, unnest(cells, recursive := true) FROM matrix_submissions)
WHERE header IS NOT NULL
GROUP BY ALL
