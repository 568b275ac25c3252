-- uses: sales_facts
SELECT invoice_date::DATE AS sales_day, brand, count(*) AS fact_count,
    coalesce(sum(amount), 0) AS amount, coalesce(sum(loose_qty), 0) AS loose_qty
FROM sales_facts
GROUP BY ALL
