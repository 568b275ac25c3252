SELECT *, trim(ordered_item, ' ') AS item_code FROM order_lines WHERE ordered_quantity > 0 AND item_code <> ''
