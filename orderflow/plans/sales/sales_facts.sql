-- uses: invoiced_order_lines, customer_sites
WITH rates AS (
    SELECT *, (generate_subscripts(conversion_rates, 1) - 1)::INT AS rate_pos,
        unnest(conversion_rates) AS conversion_rate
    FROM item_master
    WHERE organization_id = 82
)
SELECT invoice_line_id, rate_pos, line_id, invoice_id, invoice_number, invoice_date, creation_date,
    site_use_id, c.account_id, ship_to_org_id,
    nullif(trim(party_name, ' '), '') AS customer_name, nullif(trim(rep.name, ' '), '') AS sales_rep,
    item_id, item_code, nullif(trim(ordered_item, ' '), '') AS ordered_item,
    nullif(trim(rates.description, ' '), '') AS item_description, nullif(trim(brand, ' '), '') AS brand,
    order_uom, primary_uom, conversion_rate, invoiced_quantity, unit_selling_price,
    invoiced_quantity::DECIMAL(38,4) * unit_selling_price AS amount,
    invoiced_quantity::DECIMAL(38,4) * if(order_uom = primary_uom, 1, conversion_rate) AS loose_qty,
    invoiced_quantity::DOUBLE / if(order_uom = primary_uom, nullif(conversion_rate, 0), 1)::DOUBLE AS carton_qty
FROM invoiced_order_lines l
JOIN rates USING (item_id)
JOIN customer_sites c ON site_use_id = ship_to_site_use_id
JOIN master_records rep ON rep.kind = 'sales_rep' AND rep.record_id = salesrep_id
WHERE invoiced_quantity <> 0 AND l.description NOT LIKE '100%'
