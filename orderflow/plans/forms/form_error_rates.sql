-- uses: checked_product_lines
SELECT f.workbook, f.sheet, count(DISTINCT row_id) AS form_rows,
    count(*) FILTER (pos IS NULL) AS rows_without_items, count(pos) AS line_count,
    count(*) FILTER (reject_reason = 'bad_outlet') AS bad_outlet,
    count(*) FILTER (reject_reason = 'bad_attributes') AS bad_attributes,
    count(*) FILTER (reject_reason = 'bad_price') AS bad_price,
    count(*) FILTER (reject_reason = 'bad_quantity') AS bad_quantity,
    count(reject_reason) / nullif(count(pos), 0) AS reject_rate
FROM list_submissions f
LEFT JOIN checked_product_lines USING (row_id)
GROUP BY ALL
