-- uses: product_pieces
WITH forms AS (
    SELECT *,
        TRY_CAST(regexp_extract(split_part(outlet, '-', 1), '^[\t-\r\x{85}\p{Z}]*(\d+)[\t-\r\x{85}\p{Z}]*$', 1)
            AS BIGINT) AS first_id,
        TRY_CAST(regexp_extract(split_part(outlet, '-', 2), '^[\t-\r\x{85}\p{Z}]*(\d+)[\t-\r\x{85}\p{Z}]*$', 1)
            AS BIGINT) AS second_id,
        CASE WHEN regexp_full_match(delivery_date, '\d\d?-\d\d?-\d{4}') AND delivery_date NOT LIKE '%0000'
            THEN try_strptime(delivery_date, '%d-%m-%Y')::DATE END AS delivery_day
    FROM list_submissions
)
SELECT *,
    CASE
        WHEN first_id IS NULL OR second_id IS NULL THEN 'bad_outlet'
        WHEN attribute_count > 3 THEN 'bad_attributes'
        WHEN price_text IS NOT NULL AND unit_price IS NULL THEN 'bad_price'
        WHEN quantity IS NULL THEN 'bad_quantity'
    END AS reject_reason
FROM product_pieces
JOIN forms USING (row_id)
WHERE is_item
