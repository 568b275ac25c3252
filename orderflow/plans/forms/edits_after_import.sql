-- uses: first_imports
WITH compared AS (
    SELECT row_id, submission_id, fetched_at,
        [
            CASE WHEN delivery_date IS DISTINCT FROM lag(delivery_date) OVER versions THEN 'delivery_date' END,
            CASE WHEN outlet IS DISTINCT FROM lag(outlet) OVER versions THEN 'outlet' END,
            CASE WHEN products IS DISTINCT FROM lag(products) OVER versions THEN 'products' END,
            CASE WHEN remark IS DISTINCT FROM lag(remark) OVER versions THEN 'remark' END
        ] AS fields
    FROM list_submissions
    WINDOW versions AS (PARTITION BY submission_id ORDER BY fetched_at, row_id)
    QUALIFY row_number() OVER versions > 1
)
SELECT row_id, submission_id, fetched_at, imported_at, [f FOR f IN fields IF f IS NOT NULL] AS changed_fields
FROM compared
JOIN first_imports USING (submission_id)
WHERE fetched_at > imported_at AND len(changed_fields) > 0
