-- uses: sales_facts
SELECT (3 - grouping(invoice_month) - grouping(brand) - grouping(sales_rep))::INT AS depth,
    invoice_month, brand, sales_rep, coalesce(sum(amount), 0) AS amount, coalesce(sum(loose_qty), 0) AS loose_qty,
    count(DISTINCT invoice_id) AS invoice_count, count(DISTINCT account_id) AS account_count
FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS invoice_month FROM sales_facts)
GROUP BY ROLLUP (invoice_month, brand, sales_rep)
HAVING count(*) > 0
