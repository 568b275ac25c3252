-- uses: filled_matrix_cells, unpivot_matrix
WITH latest AS (
    SELECT DISTINCT *
    FROM filled_matrix_cells
    NATURAL JOIN (
        SELECT workbook, sheet, submission_id, max(fetched_at) AS fetched_at FROM matrix_submissions GROUP BY ALL
    )
), wanted AS (
    SELECT workbook, sheet, submission_id, header, sum(quantity) AS quantity FROM latest GROUP BY ALL
), ordered AS (
    SELECT workbook, sheet, submission_id, header, count(*) AS line_count, sum(quantity) AS ordered_quantity
    FROM unpivot_matrix
    WHERE quantity IS NOT NULL
    GROUP BY ALL
)
SELECT ordered.*, coalesce(quantity, 0) AS wanted_quantity
FROM ordered
LEFT JOIN wanted USING (workbook, sheet, submission_id, header)
WHERE ordered_quantity > wanted_quantity
