-- uses: sales_facts
WITH daily AS (
    SELECT brand, invoice_date::DATE AS day, sum(amount) AS amount FROM sales_facts GROUP BY ALL
), calendar AS (
    SELECT brand, unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE AS sales_day
    FROM (SELECT DISTINCT brand, date_trunc('month', day) AS month FROM daily)
)
SELECT c.brand, sales_day, coalesce(d.amount, 0) AS amount,
    sum(coalesce(d.amount, 0)) OVER (PARTITION BY c.brand, last_day(sales_day) ORDER BY sales_day) AS month_to_date
FROM calendar c
LEFT JOIN daily d ON d.brand IS NOT DISTINCT FROM c.brand AND day = sales_day
