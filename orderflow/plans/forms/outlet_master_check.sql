-- uses: accepted_order_lines, customer_sites
SELECT bill_to, ship_to,
    CASE
        WHEN ship_to NOT IN (SELECT record_id FROM master_records WHERE kind = 'site_use') THEN 'unknown_ship_to'
        WHEN site_use_id IS NULL THEN 'broken_site'
        WHEN account_id <> bill_to THEN 'wrong_bill_to'
        ELSE 'ok'
    END AS status,
    account_id AS master_account_id, order_count
FROM (SELECT bill_to, ship_to, count(DISTINCT po_no) AS order_count FROM accepted_order_lines GROUP BY ALL)
LEFT JOIN customer_sites ON site_use_id = ship_to
