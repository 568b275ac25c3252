-- uses: current_order_lines
WITH items AS (
    SELECT * FROM item_master WHERE organization_id = 82
    QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY item_id) = 1
), converted AS (
    SELECT *,
        CASE
            WHEN uom = primary_uom THEN quantity::DECIMAL(38,8)
            WHEN uom = 'CT' AND conversion_rates[1] > 0 THEN quantity::DECIMAL(38,4) * conversion_rates[1]
        END AS loose
    FROM current_order_lines
    LEFT JOIN items USING (item_code)
)
SELECT delivery_day, right(po_no, 1) AS store, item_code, coalesce(sum(loose), 0) AS loose_qty,
    count(*) AS line_count, count(*) - count(loose) AS unconverted_lines, count(DISTINCT ship_to) AS outlet_count
FROM converted
GROUP BY ALL
