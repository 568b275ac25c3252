-- uses: multi_source_orders
WITH landings AS (
    SELECT submission_id, fetched_at, row_id, try_strptime(delivery_date, '%d-%m-%Y')::DATE AS delivery_day
    FROM (FROM list_submissions UNION ALL BY NAME FROM matrix_submissions)
    WHERE regexp_full_match(delivery_date, '\d\d?-\d\d?-\d{4}') AND delivery_date NOT LIKE '%0000'
), days AS (
    FROM landings
    WHERE delivery_day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY submission_id ORDER BY fetched_at DESC, row_id DESC NULLS LAST, delivery_day DESC) = 1
)
SELECT po_no, delivery_day, count(*) AS line_count, sum(amount_required) AS amount,
    (DATE '2025-03-31' - delivery_day)::INT AS days_overdue
FROM multi_source_orders
JOIN days ON submission_id = left(po_no, -2)
WHERE delivery_day < DATE '2025-03-31'
GROUP BY po_no, delivery_day
