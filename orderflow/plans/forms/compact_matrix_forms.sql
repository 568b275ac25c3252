SELECT workbook, sheet, count(*) AS form_rows,
    max(len([c FOR c IN cells IF list_contains(used, c.header)]))::INT AS columns_kept
FROM matrix_submissions
LEFT JOIN (
    SELECT workbook, sheet, list(DISTINCT header) AS used
    FROM (SELECT workbook, sheet, unnest(cells, recursive := true) FROM matrix_submissions)
    WHERE value IS NOT NULL
    GROUP BY ALL
) USING (workbook, sheet)
GROUP BY ALL
