-- uses: sales_facts
SELECT line_id, count(*) AS fact_count, count(DISTINCT invoice_line_id) AS invoice_line_count,
    CASE invoice_line_count WHEN fact_count THEN 'invoice_lines' WHEN 1 THEN 'conversions' ELSE 'both' END AS cause,
    any_value(amount) AS line_amount, line_amount * (fact_count - 1) AS overstated_amount
FROM sales_facts
GROUP BY line_id
HAVING fact_count > 1
