-- uses: sales_facts
SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, brand,
    coalesce(sum(amount), 0) AS reported_amount,
    coalesce(sum(amount) FILTER (billing = 1), 0) AS corrected_amount,
    coalesce(sum(amount) FILTER (billing > 1), 0) AS overstated_amount
FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY invoice_date, invoice_line_id, rate_pos) AS billing
    FROM sales_facts
)
GROUP BY ALL
