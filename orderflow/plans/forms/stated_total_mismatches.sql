-- uses: parse_product_lines
WITH stated AS (
    SELECT row_id, submission_id, replace(replace(string_split(products, 'Total:')[-1], ',', ''), ' SGD', '') AS text,
        TRY_CAST(regexp_extract(text, '^[\t-\r\x{85}\p{Z}]*([+-]?(\d+\.?\d*|\.\d+))[\t-\r\x{85}\p{Z}]*$', 1)
            AS DECIMAL(18,4)) AS stated_total
    FROM list_submissions
    WHERE contains(products, 'Total:')
)
SELECT row_id, submission_id, stated_total, coalesce(sum(unit_price::DECIMAL(38,4) * quantity), 0) AS parsed_total,
    stated_total - parsed_total AS difference,
    count(pos) FILTER (unit_price IS NULL OR quantity IS NULL) AS unread_lines
FROM stated
LEFT JOIN parse_product_lines USING (row_id)
GROUP BY row_id, submission_id, stated_total
HAVING abs(difference) > 0.01
