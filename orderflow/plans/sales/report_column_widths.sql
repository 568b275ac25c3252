-- uses: monthly_sales_report
WITH shown AS (
    SELECT [Invoice_Date, Invoice_Number, Ship_Code::VARCHAR, Customer_Name, Brands, ItemCode, ItemDesc,
        numbers[1], SalesRep, numbers[2], numbers[3], numbers[4]] AS cells
    FROM (
        SELECT *,
            [regexp_replace(number::DECIMAL(38,4)::VARCHAR, '\.?0{0,4}$', '')
                FOR number IN [Unit::VARCHAR, Sales_Amount::VARCHAR, LOOSEQTY::VARCHAR, CTNQTY::VARCHAR]] AS numbers
        FROM monthly_sales_report
    )
), names AS (
    SELECT ['Invoice_Date', 'Invoice_Number', 'Ship_Code', 'Customer_Name', 'Brands', 'ItemCode', 'ItemDesc',
        'Unit', 'SalesRep', 'Sales_Amount', 'LOOSEQTY', 'CTNQTY'] AS cells
)
SELECT (SELECT cells FROM names)[column_pos] AS column_name, column_pos, max(length(cell))::INT AS max_length,
    least(max_length + 2, 50) AS width
FROM (
    SELECT generate_subscripts(cells, 1)::INT AS column_pos, unnest(cells) AS cell
    FROM (FROM shown UNION ALL FROM names)
)
GROUP BY column_pos
