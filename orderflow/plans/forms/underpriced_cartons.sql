-- uses: unpivot_matrix, matrix_price_list
WITH items AS (
    SELECT DISTINCT ON (item_code) item_code, if(conversion_rates[1] > 0, conversion_rates[1], NULL) AS per_carton
    FROM item_master
    WHERE organization_id = 82
    ORDER BY item_code, item_id
), ordered AS (
    SELECT workbook, sheet, header, item_code, count(*) AS line_count,
        TRY_CAST(sum(quantity) AS DECIMAL(18,4)) AS cartons, unit_price, per_carton
    FROM unpivot_matrix
    JOIN matrix_price_list USING (header)
    LEFT JOIN items USING (item_code)
    WHERE quantity > 0 AND uom = 'CT' AND loose_uom <> 'CT' AND price_ct IS NULL AND price_ea IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    TRY_CAST(round(cartons::DECIMAL(38,4) * (per_carton - 1), 4) AS DECIMAL(18,4)) * unit_price::DECIMAL(38,4)
        AS undercharged_amount
FROM ordered
