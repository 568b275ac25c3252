-- uses: purchases
SELECT line_id, item_code, order_uom, ordered_quantity, median_quantity
FROM purchases
JOIN (
    SELECT item_code, order_uom, list_sort(list(ordered_quantity))[(count(*) + 1) // 2] AS median_quantity
    FROM purchases
    GROUP BY ALL
    HAVING count(*) >= 20
) USING (item_code, order_uom)
WHERE ordered_quantity >= 10 * median_quantity::DECIMAL(38,4)
