-- uses: matrix_empty_columns
WITH parts AS (
    SELECT header, string_split(header, '>>') AS sections,
        string_split(sections[2], '-') AS item,
        string_split(item[1], '/') AS spec,
        string_split(spec[2], '$') AS carton,
        [coalesce(carton[1], ''), coalesce(array_to_string(spec[3:], '/'), '')] AS units_and_codes
    FROM (SELECT DISTINCT header FROM matrix_empty_columns WHERE NOT contains(header, 'Outlet'))
), texts AS (
    SELECT header, sections[1] AS item_group,
        CASE WHEN len(item) > 1 THEN array_to_string(item[2:], '-') END AS item_name,
        CASE WHEN len(sections) > 2 THEN array_to_string(sections[3:], '>>') END AS selector,
        replace(regexp_extract(spec[1], '(?s)\((.*)', 1), '$', '') AS loose_text,
        array_to_string(carton[2:], '$') AS carton_text,
        [regexp_extract(part, '^[^)]*') FOR part IN units_and_codes] AS units,
        [regexp_extract(part, '(?s)\)(.*)', 1) FOR part IN units_and_codes] AS codes,
        [regexp_extract(part, '(?s)^[\t-\r\x{85}\p{Z}]*(.*?)[\t-\r\x{85}\p{Z}]*$', 1)
            FOR part IN units || codes] AS bare
    FROM parts
), priced AS (
    SELECT header, item_group, item_name, replace(bare[3] || bare[4], ' ', '') AS item_code, selector,
        bare[1] || bare[2] AS loose_uom,
        TRY_CAST(regexp_extract(loose_text, '^[\t-\r\x{85}\p{Z}]*([+-]?(\d+\.?\d*|\.\d+))[\t-\r\x{85}\p{Z}]*$', 1)
            AS DECIMAL(18,4)) AS price_ea,
        TRY_CAST(regexp_extract(carton_text, '^[\t-\r\x{85}\p{Z}]*([+-]?(\d+\.?\d*|\.\d+))[\t-\r\x{85}\p{Z}]*$', 1)
            AS DECIMAL(18,4)) AS price_ct,
        if(contains(selector, 'EA'), loose_uom, 'CT') AS uom
    FROM texts
)
SELECT *, if(price_ct IS NOT NULL AND contains(uom, 'CT'), price_ct, price_ea) AS unit_price FROM priced
