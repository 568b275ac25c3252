-- uses: accepted_order_lines
WITH numbered AS (
    SELECT l.workbook, l.sheet, item_code, uom, unit_price, submitted_at,
        row_number() OVER (PARTITION BY l.workbook, l.sheet, item_code, uom ORDER BY submitted_at, row_id, pos) AS n,
        row_number() OVER (
            PARTITION BY l.workbook, l.sheet, item_code, uom, unit_price ORDER BY submitted_at, row_id, pos
        ) AS n_at_price
    FROM accepted_order_lines l
    JOIN list_submissions USING (row_id)
    WHERE uom IS NOT NULL AND submitted_at IS NOT NULL
), runs AS (
    SELECT workbook, sheet, item_code, uom, unit_price,
        min(n) AS first_n, min(submitted_at) AS valid_from, count(*) AS line_count
    FROM numbered
    GROUP BY workbook, sheet, item_code, uom, unit_price, n - n_at_price
)
SELECT workbook, sheet, item_code, uom, (row_number() OVER history)::INT AS version, unit_price,
    valid_from, lead(valid_from) OVER history AS valid_to, line_count
FROM runs
WINDOW history AS (PARTITION BY workbook, sheet, item_code, uom ORDER BY first_n)
