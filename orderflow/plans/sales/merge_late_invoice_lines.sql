-- uses: sales_facts
SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, site_use_id, item_id, count(*) AS fact_count,
    coalesce(sum(amount), 0) AS amount, coalesce(sum(loose_qty), 0) AS loose_qty,
    coalesce(sum(amount) FILTER (creation_date::DATE > last_day(invoice_date)), 0) AS late_amount,
    max(creation_date) AS last_created_at
FROM sales_facts
GROUP BY ALL
