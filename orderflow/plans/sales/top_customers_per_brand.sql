-- uses: sales_facts
WITH accounts AS (
    SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, brand, account_id,
        coalesce(sum(amount), 0) AS amount
    FROM sales_facts
    WHERE brand IS NOT NULL
    GROUP BY ALL
)
SELECT a.invoice_month, a.brand, (row_number() OVER (market ORDER BY a.amount DESC, a.account_id))::INT AS place,
    a.account_id, a.amount, a.amount::DOUBLE / nullif(sum(a.amount) OVER market, 0)::DOUBLE AS share,
    coalesce(b.amount, 0) AS previous_amount
FROM accounts a
LEFT JOIN accounts b
    ON b.brand = a.brand AND b.account_id = a.account_id AND b.invoice_month + INTERVAL 1 MONTH = a.invoice_month
WINDOW market AS (PARTITION BY a.invoice_month, a.brand)
QUALIFY place <= 10
