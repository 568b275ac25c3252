-- uses: sales_facts, customer_sites
SELECT f.invoice_date::DATE AS sales_day, strftime(creation_date, '%d-%m-%Y') AS Invoice_Date,
    invoice_number AS Invoice_Number, ship_to_org_id AS Ship_Code, customer_name AS Customer_Name, brand AS Brands,
    ordered_item AS ItemCode, item_description AS ItemDesc, conversion_rate AS Unit, sales_rep AS SalesRep,
    sum(amount) AS Sales_Amount, sum(loose_qty) AS LOOSEQTY, sum(carton_qty) AS CTNQTY
FROM sales_facts f
JOIN customer_sites USING (site_use_id)
WHERE starts_with(item_code, 'FR') AND f.invoice_date::DATE BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, invoiced_quantity, unit_selling_price, order_uom, primary_uom,
    customer_class, category, attribute1, attribute2, postal_code, address1
