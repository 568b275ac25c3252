SELECT trim(ordered_item, ' ') AS item_code, order_uom,
    coalesce(sum(ordered_quantity) FILTER (ordered_quantity > 0), 0) AS ordered_qty,
    coalesce(sum(invoiced_quantity) FILTER (ordered_quantity > 0), 0) AS invoiced_qty,
    -coalesce(sum(invoiced_quantity) FILTER (ordered_quantity < 0), 0) AS returned_qty,
    count(*) FILTER (ordered_quantity > 0 AND invoiced_quantity < ordered_quantity) AS short_lines,
    invoiced_qty::DOUBLE / nullif(ordered_qty, 0)::DOUBLE AS fill_rate,
    returned_qty::DOUBLE / nullif(invoiced_qty, 0)::DOUBLE AS return_rate
FROM order_lines
WHERE ordered_quantity IS NOT NULL AND invoiced_quantity IS NOT NULL AND item_code <> ''
GROUP BY item_code, order_uom
