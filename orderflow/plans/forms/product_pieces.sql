WITH cut AS (
    SELECT row_id, (generate_subscripts(pieces, 1) - 1)::INT AS pos,
        regexp_extract(unnest(pieces), '(?s)^[\t-\r\x{85}\p{Z}]*(.*?)[\t-\r\x{85}\p{Z}]*$', 1) AS piece
    FROM (SELECT row_id, string_split(products, ')') AS pieces FROM list_submissions)
), parts AS (
    SELECT *, split_part(piece, '-', 1) AS item_name,
        CASE WHEN contains(piece, '-') THEN substr(piece, instr(piece, '-') + 1) END AS rest,
        CASE WHEN contains(rest, '(') THEN string_split(substr(rest, instr(rest, '(') + 1), ', ') END AS attributes
    FROM cut
), texts AS (
    SELECT row_id, pos, piece, item_name, string_split(rest, '(')[1] AS raw_code,
        attributes IS NOT NULL OR contains(piece, 'Quantity:') AS is_item,
        coalesce(len(attributes), 0)::INT AS attribute_count,
        replace(replace(attributes[1], 'Amount: ', ''), ' SGD', '') AS price_text,
        replace(attributes[2], 'Quantity:', '') AS quantity_text,
        replace(attributes[3], ': ', '') AS uom,
        TRY_CAST(regexp_extract(price_text, '^[\t-\r\x{85}\p{Z}]*([+-]?(\d+\.?\d*|\.\d+))[\t-\r\x{85}\p{Z}]*$', 1)
            AS DECIMAL(18,4)) AS unit_price,
        TRY_CAST(regexp_extract(quantity_text, '^[\t-\r\x{85}\p{Z}]*([+-]?(\d+\.?\d*|\.\d+))[\t-\r\x{85}\p{Z}]*$', 1)
            AS DECIMAL(18,4)) AS quantity
    FROM parts
)
SELECT * FROM texts
